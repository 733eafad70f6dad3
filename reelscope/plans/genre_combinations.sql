-- each genre's most frequent partner, smallest partner on ties
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH movie_genres AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies),
pairs AS (
  SELECT a.genre, b.genre AS partner, CAST(count(*) AS BIGINT) AS n
  FROM movie_genres a JOIN movie_genres b ON a.movieId = b.movieId AND a.genre <> b.genre
  GROUP BY a.genre, b.genre
)
SELECT n AS times_related, genre, partner AS most_related_genre
FROM pairs
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY n DESC, partner) = 1
ORDER BY genre
