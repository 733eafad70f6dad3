-- the ten best qualifying films by mean
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH qualified AS (
  SELECT movieId, count(rating) AS scores, CAST(CAST(sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) * 10000 + count(rating)) // NULLIF(2 * count(rating), 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS average_score
  FROM ratings GROUP BY movieId HAVING count(rating) >= 5000
)
SELECT q.average_score, m.title
FROM qualified q JOIN movies m ON q.movieId = m.movieId
ORDER BY q.average_score DESC NULLS LAST, q.movieId, m.title
LIMIT 10
