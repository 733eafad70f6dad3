-- label occurrences per genre over all catalogue rows
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH movie_genres AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, count(*) AS films FROM movie_genres GROUP BY genre
