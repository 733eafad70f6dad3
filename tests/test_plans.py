"""Physical plans: no cartesian products, no Python on the row path,
top-k without a full sort, pruned scans, partial group limits."""

import inspect

import pytest

from pyspark.sql import functions as F

from reelscope import jobs
from reelscope.plans import users
from reelscope.sources.tables import load_movies, load_ratings
from tests.conftest import table_dirs

PYTHON_ALLOWED = {"recommend_films", "reception_shifts"}
WRITES = {"run_metrics_job", "custom_metric"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def job_names():
    return [
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
        and n not in WRITES and not n.endswith("_metric")
    ]


@pytest.mark.parametrize("name", job_names())
def test_no_cartesian_product_or_row_python(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, table_dirs(data_dir)[0]))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    if name not in PYTHON_ALLOWED:
        assert "Python" not in text and "Pandas" not in text


def test_top_k_is_taken_without_a_full_sort(spark, data_dir):
    folder = table_dirs(data_dir)[0]
    for name in ["best_films", "most_rated_films", "lowest_rating_users", "user_genre_ratings"]:
        assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, folder)), name


def test_scans_read_only_the_needed_columns(spark, data_dir):
    folder = table_dirs(data_dir)[0]
    text = plan(jobs.movie_rating_stats(spark, folder))
    assert "ReadSchema: struct<movieId:bigint,rating:decimal(10,2)>" in text
    text = plan(jobs.most_rated_films(spark, folder))
    assert "ReadSchema: struct<movieId:bigint>" in text


def test_per_genre_ranking_limits_before_the_shuffle(spark, data_dir):
    text = plan(jobs.best_films_by_genre(spark, table_dirs(data_dir)[0]))
    assert "WindowGroupLimit" in text


def test_first_user_rows_push_a_runtime_bound_into_the_scan(spark, data_dir):
    text = plan(jobs.user_genre_ratings(spark, table_dirs(data_dir)[0]))
    assert "LessThanOrEqual(userId,ScalarSubquery" in text


@pytest.fixture
def no_broadcasts(spark):
    """Many small partitions and no broadcast joins, as if every table were large."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


def test_the_hot_film_is_split_when_the_catalogue_is_not_broadcast(spark, data_dir, no_broadcasts):
    # the hot film's partition must dwarf the median one: use the largest tables
    folder = table_dirs(data_dir, ("sf0.1",))[0]
    assert "SortMergeJoin(skew=true)" in final_plan(jobs.rating_genre_rows(spark, folder))


def test_the_busiest_account_is_split(spark, data_dir, no_broadcasts):
    folder = table_dirs(data_dir, ("sf0.1",))[0]
    ratings = load_ratings(spark, folder)
    dominant = F.when(F.crc32(F.col("timestamp").cast("string")) % 5 < 2, 1).otherwise(F.col("userId"))
    ratings = ratings.withColumn("userId", dominant)
    for found in (users.user_genre_ratings(load_movies(spark, folder), ratings), users.active_user_ratings(ratings)):
        joins = [line for line in final_plan(found).splitlines() if "LeftSemi" in line]
        assert joins and all("SortMergeJoin(skew=true)" in line for line in joins)
