-- rows per (movieId, score value)
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
SELECT movieId, rating, count(*) AS rows FROM ratings GROUP BY movieId, rating
