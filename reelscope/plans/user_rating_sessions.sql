-- per user, bursts of ratings separated by more than an hour (3600 s) without a rating
-- Each timed row starts a session when the previous time of its user is absent or more
-- than 3600 s earlier; a running count of starts up to and including equal times numbers
-- the sessions, so rows at one time share a session whatever their order.  Rows without a
-- time form one row per user with NULL session, start and end.
-- Means: exact quotient of the score sum by the score count, half-up to 6 places.
WITH ordered AS (
    SELECT userId, "timestamp", rating,
           lag("timestamp") OVER (PARTITION BY userId ORDER BY "timestamp") AS previous_time
    FROM ratings
    WHERE "timestamp" IS NOT NULL
), numbered AS (
    SELECT userId, "timestamp", rating,
           sum(CASE WHEN previous_time IS NULL OR "timestamp" - previous_time > 3600 THEN 1 ELSE 0 END)
               OVER (PARTITION BY userId ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM ordered
    UNION ALL
    SELECT userId, "timestamp", rating, NULL AS session
    FROM ratings
    WHERE "timestamp" IS NULL
)
SELECT userId, session, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS ratings, count(rating) AS scores,
       CAST(CAST(sign(sum(rating)) * ((2 * abs(CAST(sum(rating) * 100 AS HUGEINT)) * 10000 + count(rating)) // NULLIF(2 * count(rating), 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS mean
FROM numbered
GROUP BY userId, session
