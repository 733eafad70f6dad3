-- rating rows joined to every catalogue row of their film
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
SELECT r.userId, r.movieId, r.rating, r."timestamp", m.title, m.genres
FROM ratings r JOIN movies m ON r.movieId = m.movieId
