-- the film-to-genre bridge
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies
