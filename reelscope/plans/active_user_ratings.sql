-- all rating rows of users with at least 250 rating rows
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH active AS (SELECT userId FROM ratings WHERE userId IS NOT NULL GROUP BY userId HAVING count(*) >= 250)
SELECT userId, movieId, rating, "timestamp" FROM ratings
WHERE userId IN (SELECT userId FROM active)
