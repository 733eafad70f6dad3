-- ordered pairs of different label occurrences within one movieId
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH movie_genres AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT a.genre, b.genre AS partner, CAST(count(*) AS BIGINT) AS pairs
FROM movie_genres a JOIN movie_genres b ON a.movieId = b.movieId AND a.genre <> b.genre
GROUP BY a.genre, b.genre
