-- the three best qualifying films of every genre
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH qualified AS (
  SELECT movieId, count(rating) AS scores, CAST(CAST(sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) * 10000 + count(rating)) // NULLIF(2 * count(rating), 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS average_score
  FROM ratings GROUP BY movieId HAVING count(rating) >= 5000
),
labelled AS (
  SELECT DISTINCT unnest(string_split(m.genres, '|')) AS genre, q.movieId, m.title, q.average_score
  FROM qualified q JOIN movies m ON q.movieId = m.movieId
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movieId, title, average_score FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY average_score DESC NULLS LAST, movieId, title) AS rank
  FROM labelled
) WHERE rank <= 3
