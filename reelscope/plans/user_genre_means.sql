-- user-by-genre means of users with at least 250 rating rows
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH movie_genres AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies), active AS (SELECT userId FROM ratings WHERE userId IS NOT NULL GROUP BY userId HAVING count(*) >= 250)
SELECT r.userId, CAST(CAST(sign(sum(r.rating)) * ((2 * abs(CAST(sum(r.rating) * 100 AS HUGEINT)) * 10000 + count(r.rating)) // NULLIF(2 * count(r.rating), 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS average_score, g.genre
FROM ratings r JOIN movie_genres g ON r.movieId = g.movieId
WHERE r.userId IN (SELECT userId FROM active)
GROUP BY r.userId, g.genre
