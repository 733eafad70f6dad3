SELECT userId, movieId, rating, timestamp
FROM ratings
WHERE userId IS NOT NULL
  AND movieId IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL)
  AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)
QUALIFY row_number() OVER (
    PARTITION BY userId, movieId ORDER BY timestamp DESC NULLS LAST, rating DESC
) = 1
