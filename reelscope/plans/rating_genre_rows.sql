-- one row per rating, catalogue row and label occurrence
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH movie_genres AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT r.userId, r.movieId, r.rating, g.genre
FROM ratings r JOIN movie_genres g ON r.movieId = g.movieId
