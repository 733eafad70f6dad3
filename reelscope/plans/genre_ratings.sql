-- mean score of every genre over individual ratings
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH movie_genres AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT CAST(CAST(sign(sum(r.rating)) * ((2 * abs(CAST(sum(r.rating) * 100 AS HUGEINT)) * 10000 + count(r.rating)) // NULLIF(2 * count(r.rating), 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS average_rating, g.genre
FROM ratings r JOIN movie_genres g ON r.movieId = g.movieId
GROUP BY g.genre
ORDER BY average_rating DESC NULLS LAST, g.genre
