-- the ten users with the most rating rows
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
SELECT userId, count(*) AS ratings, count(rating) AS scores
FROM ratings GROUP BY userId
ORDER BY ratings DESC, userId ASC NULLS FIRST
LIMIT 10
