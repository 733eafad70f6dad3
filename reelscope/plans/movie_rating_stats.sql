-- per-film rows, scores and mean over the whole rating table
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
SELECT movieId, count(*) AS ratings, count(rating) AS scores, CAST(CAST(sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) * 10000 + count(rating)) // NULLIF(2 * count(rating), 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS mean
FROM ratings GROUP BY movieId
