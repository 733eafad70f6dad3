-- the ten largest row counts per movieId, then titles
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH top AS (
  SELECT movieId, count(*) AS times_rated FROM ratings GROUP BY movieId
  ORDER BY times_rated DESC, movieId ASC NULLS FIRST LIMIT 10
)
SELECT t.times_rated, m.title
FROM top t JOIN movies m ON t.movieId = m.movieId
ORDER BY t.times_rated DESC, t.movieId, m.title
