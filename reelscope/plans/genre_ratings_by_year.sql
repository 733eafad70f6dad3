-- mean score of every genre per UTC calendar year of the rating time
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
-- Year: from whole days since 1970-01-01; times beyond the date range give NULL.
WITH movie_genres AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT g.genre,
       year(DATE '1970-01-01' + TRY_CAST(floor(r."timestamp" / 86400) AS INTEGER)) AS year,
       count(*) AS ratings, count(r.rating) AS scores,
       CAST(CAST(sign(sum(r.rating)) * ((2 * abs(CAST(sum(r.rating) * 100 AS HUGEINT)) * 10000 + count(r.rating)) // NULLIF(2 * count(r.rating), 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS average_rating
FROM ratings r JOIN movie_genres g ON r.movieId = g.movieId
GROUP BY 1, 2
ORDER BY g.genre, year NULLS FIRST
