WITH scores AS (
    SELECT userId, movieId, count(*) AS n, avg(rating::DOUBLE) AS score
    FROM ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
    GROUP BY ALL
), deviations AS (
    SELECT userId, movieId, score - avg(score) OVER (PARTITION BY userId) AS taste,
           sum(n) OVER (PARTITION BY movieId) AS film_scores
    FROM scores
), tastes AS (
    SELECT *, sum(taste * taste) OVER (PARTITION BY movieId) AS square
    FROM deviations
    WHERE film_scores >= 5000
), pairs AS (
    SELECT a.movieId, b.movieId AS similar_movieId, count(*) AS common_users,
           CAST(sum(a.taste * b.taste) / nullif(sqrt(any_value(a.square) * any_value(b.square)), 0) AS DECIMAL(7, 6)) AS similarity
    FROM tastes a JOIN tastes b ON a.userId = b.userId AND a.movieId <> b.movieId
    GROUP BY ALL
)
SELECT movieId,
       row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, similar_movieId) AS rank,
       similar_movieId, common_users, similarity
FROM pairs
WHERE similarity > 0
QUALIFY rank <= 10
