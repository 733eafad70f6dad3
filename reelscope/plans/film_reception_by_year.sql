-- per film and UTC calendar year of the rating time: rows, scores and mean
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
-- Year: from whole days since 1970-01-01; times beyond the date range give NULL.
SELECT movieId,
       year(DATE '1970-01-01' + TRY_CAST(floor("timestamp" / 86400) AS INTEGER)) AS year,
       count(*) AS ratings, count(rating) AS scores,
       CAST(CAST(sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) * 10000 + count(rating)) // NULLIF(2 * count(rating), 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS mean
FROM ratings
GROUP BY 1, 2
