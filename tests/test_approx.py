"""Estimates stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from reelscope.plans import approx
from reelscope.plans.approx import frequent_items
from reelscope.sources.tables import load_movies, load_ratings
from tests.conftest import duck_for, table_dirs


def _exact_counts(df, key):
    return {r[0]: r[1] for r in df.groupBy(key).count().collect()}


def test_frequent_items_bound_holds_when_counters_are_pruned(spark):
    # skewed made-up keys: key 0 takes a third of the rows, then a long tail
    n = 60000
    df = spark.range(n, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(0))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") * 7919) % 5000 + 1)
        .alias("k")
    )
    eps = 0.002
    est = {r[0]: r[1] for r in frequent_items(df, "k", 10, eps).collect()}
    true = _exact_counts(df, "k")
    assert est[0] == true[0] and abs(est[None] - true[None]) <= eps * n
    for key, count in est.items():
        assert abs(count - true[key]) <= eps * n, key


def test_most_active_users_and_most_rated_films_meet_the_bounds(spark, data_dir):
    for folder in table_dirs(data_dir, ("sf0.01", "odd")):
        ratings = load_ratings(spark, folder)
        n = ratings.count()
        for key, name, fn in [
            ("userId", "ratings", approx.approx_most_active_users),
            ("movieId", "times_rated", approx.approx_most_rated_films),
        ]:
            eps, k = 0.0001, 10
            true = _exact_counts(ratings, key)
            got = {r[key]: r[name] for r in fn(ratings, k=k, eps=eps).collect()}
            kth = sorted(true.values(), reverse=True)[k - 1]
            assert len(got) <= k
            assert all(abs(got[u] - true[u]) <= eps * n for u in got)
            assert all(u in got for u, c in true.items() if c > kth + 2 * eps * n)
            assert all(true[u] >= kth - 2 * eps * n for u in got)


def test_film_raters_within_the_relative_error(spark, data_dir):
    for folder in table_dirs(data_dir, ("sf0.01", "odd")):
        rsd = 0.05
        got = {r[0]: r[1] for r in approx.approx_film_raters(load_ratings(spark, folder), rsd).collect()}
        exact = dict(duck_for(folder).sql(
            "SELECT movieId, count(DISTINCT userId) FROM ratings GROUP BY movieId").fetchall())
        assert got.keys() == exact.keys()
        close = sum(abs(got[m] - t) <= 2 * rsd * t for m, t in exact.items())
        assert close >= 0.95 * len(exact)
        assert all(abs(got[m] - t) <= 4 * rsd * t + 1 for m, t in exact.items())


def test_genre_medians_have_a_rank_near_the_middle(spark, data_dir):
    for folder in table_dirs(data_dir, ("sf0.01", "odd")):
        eps = 0.001
        got = {r[0]: r[1] for r in approx.approx_genre_median_scores(
            load_ratings(spark, folder), load_movies(spark, folder), eps).collect()}
        con = duck_for(folder)
        scores = con.sql(
            "WITH g AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies) "
            "SELECT g.genre, list(r.rating ORDER BY r.rating) FROM ratings r JOIN g USING (movieId) "
            "WHERE r.rating IS NOT NULL GROUP BY g.genre").fetchall()
        assert got.keys() == {g for g, _ in scores}
        for genre, values in scores:
            n = len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[genre]]
            assert any(abs(r - math.ceil(n / 2)) <= eps * n for r in ranks), genre
