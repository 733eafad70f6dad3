-- rating rows and non-null scores reaching each genre
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH movie_genres AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT g.genre, count(*) AS ratings, count(r.rating) AS scores
FROM ratings r JOIN movie_genres g ON r.movieId = g.movieId
GROUP BY g.genre
