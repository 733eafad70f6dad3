-- rows and scores per movieId that is NULL or not in the catalogue
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
SELECT movieId, count(*) AS ratings, count(rating) AS scores
FROM ratings r
WHERE movieId IS NULL OR NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = r.movieId)
GROUP BY movieId
