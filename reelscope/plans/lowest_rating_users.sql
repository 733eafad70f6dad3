-- the ten qualifying users with the lowest mean
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH qualified AS (
  SELECT userId, count(rating) AS movies_rated, CAST(CAST(sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) * 10000 + count(rating)) // NULLIF(2 * count(rating), 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS average_rating
  FROM ratings GROUP BY userId HAVING count(rating) >= 250
)
SELECT userId, movies_rated, average_rating FROM qualified
ORDER BY average_rating ASC NULLS FIRST, userId ASC NULLS FIRST
LIMIT 10
