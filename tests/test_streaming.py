"""Streams over arriving files equal the batch queries, across restarts."""

import time
import os
import shutil

import pyarrow.parquet as pq

from reelscope.sources.schemas import RATING_SCHEMA
from reelscope.plans import films, genres, users
from reelscope.sources.tables import load_movies, load_ratings
from reelscope.streaming import ingest, stats
from tests.conftest import multiset, rows, table_dirs


def _chunks(spark, df, folder, n):
    """Write ``df`` (kept in its row order) as ``n`` Parquet files in ``folder``."""
    table = df.toArrow()
    os.makedirs(folder)
    size = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _feed(files, incoming, starters, restart_after):
    os.makedirs(incoming, exist_ok=True)
    queries = [s() for s in starters]
    for i, f in enumerate(files, start=1):
        shutil.copy(f, os.path.join(incoming, os.path.basename(f)))
        for q in queries:
            q.processAllAvailable()
        if i == restart_after:
            for q in queries:
                q.stop()
            queries = [s() for s in starters]
    for q in queries:
        q.processAllAvailable()
        q.stop()


def test_rating_streams_equal_the_batch_results(spark, data_dir, tmp_path):
    folder = table_dirs(data_dir, ("odd",))[0]
    movies, ratings = load_movies(spark, folder), load_ratings(spark, folder)
    files = _chunks(spark, ratings, str(tmp_path / "staged"), 5)
    incoming = str(tmp_path / "in")

    def source():
        return stats.parquet_stream(spark, incoming, ratings.schema)

    run = str(tmp_path)
    occurrences = stats.write_label_occurrences(movies, f"{run}/labels")
    starters = [
        lambda: stats.start_rating_stats(source(), "movieId", f"{run}/films", f"{run}/c1"),
        lambda: stats.start_rating_stats(source(), "userId", f"{run}/users", f"{run}/c2"),
        lambda: stats.start_user_genre_stats(source(), occurrences, f"{run}/ug", f"{run}/c4"),
    ]
    _feed(files, incoming, starters, restart_after=2)
    assert multiset(stats.current_stats_with_mean(spark, f"{run}/films", "movieId")) == multiset(
        films.movie_rating_stats(ratings))
    assert multiset(stats.current_stats_with_mean(spark, f"{run}/users", "userId")) == multiset(
        users.user_rating_stats(ratings))
    assert rows(stats.current_best_films(spark, f"{run}/films", movies, min_scores=20)) == rows(
        films.best_films(movies, ratings, min_scores=20))
    assert rows(stats.current_most_rated_films(spark, f"{run}/films", movies)) == rows(
        films.most_rated_films(movies, ratings))
    assert rows(stats.current_lowest_rating_users(spark, f"{run}/users")) == rows(
        users.lowest_rating_users(ratings))
    assert rows(stats.current_genre_ratings(spark, f"{run}/films", movies)) == rows(
        genres.genre_ratings(movies, ratings))
    assert multiset(stats.current_user_genre_means(spark, f"{run}/ug", f"{run}/users")) == multiset(
        users.user_genre_means(movies, ratings))


def test_catalogue_stream_keeps_genre_combinations(spark, data_dir, tmp_path):
    folder = table_dirs(data_dir, ("odd",))[0]
    movies = load_movies(spark, folder)
    files = _chunks(spark, movies, str(tmp_path / "staged"), 4)
    incoming, run = str(tmp_path / "in"), str(tmp_path)

    def start():
        source = stats.parquet_stream(spark, incoming, movies.schema)
        return stats.start_label_occurrences(source, f"{run}/occ", f"{run}/ckpt")

    _feed(files, incoming, [start], restart_after=1)
    assert rows(stats.current_genre_combinations(spark, f"{run}/occ")) == rows(
        genres.genre_combinations(movies))


def test_csv_ingest_loads_every_file_once_across_restarts(spark, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    # three made-up score files of ten lines each
    files = []
    for i in range(3):
        path = staged / f"ratings_{i}.csv"
        path.write_text("userId,movieId,rating,timestamp\n" + "".join(
            f"{i},{j},{j % 5}.5,{1000 + j}\n" for j in range(10)))
        files.append(str(path))
    incoming, run = str(tmp_path / "in"), str(tmp_path)

    def start():
        return ingest.start_rating_ingest(spark, incoming, f"{run}/table", f"{run}/ckpt")

    _feed(files, incoming, [start], restart_after=1)
    start().stop()  # a restart with nothing new loads nothing twice
    got = ingest.ingested(spark, f"{run}/table", ingest.RATING_SCHEMA)
    assert got.count() == 30
    assert got.distinct().count() == 30


def test_changelog_replays_write_once_and_skip_uncommitted_attempts(spark, tmp_path):
    from reelscope.streaming.changelog import current, write_batch

    path = str(tmp_path / "log")
    first = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    write_batch(first, 0, path)
    write_batch(first, 0, path)  # replayed after a restart: nothing new
    write_batch(spark.createDataFrame([(1, 11)], "k int, v int"), 1, path)
    # an attempt that died before committing leaves files without _SUCCESS
    (tmp_path / "log" / "batch=2" / "attempt=0").mkdir(parents=True)
    spark.createDataFrame([(1, 99)], "k int, v int").toPandas().to_parquet(
        tmp_path / "log" / "batch=2" / "attempt=0" / "part-0.parquet")
    assert multiset(current(spark, path, ["k"])) == [(1, 11), (2, 20)]


def test_snapshots_bound_what_readers_scan_and_keep_the_result(spark, tmp_path):
    from reelscope.streaming.changelog import committed_attempts, current, write_batch

    path = str(tmp_path / "log")
    batches = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21), (None, 5)], [(1, 12)]]
    for batch_id, data in enumerate(batches):
        write_batch(spark.createDataFrame(data, "k int, v int"), batch_id, path, ["k"], compact_every=2)
    write_batch(spark.createDataFrame(batches[4], "k int, v int"), 4, path, ["k"], compact_every=2)
    assert sorted(committed_attempts(spark, path, kind="snapshot")) == [1, 3]
    assert multiset(current(spark, path, ["k"])) == multiset([(1, 12), (2, 21), (3, 30), (None, 5)])


def test_rating_stream_with_frequent_snapshots(spark, data_dir, tmp_path):
    folder = table_dirs(data_dir, ("sf0.001",))[0]
    ratings = load_ratings(spark, folder)
    files = _chunks(spark, ratings, str(tmp_path / "staged"), 5)
    incoming, run = str(tmp_path / "in"), str(tmp_path)

    def start():
        source = stats.parquet_stream(spark, incoming, ratings.schema)
        return stats.start_rating_stats(source, "userId", f"{run}/users", f"{run}/ckpt", compact_every=2)

    _feed(files, incoming, [start], restart_after=3)
    assert multiset(stats.current_stats_with_mean(spark, f"{run}/users", "userId")) == multiset(
        users.user_rating_stats(ratings))


def test_stream_session_sizes_state_without_touching_the_callers_session(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    session = stats.stream_session(spark, 3)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert session.sparkContext is spark.sparkContext


def test_ingested_table_is_empty_before_the_first_batch(spark, tmp_path):
    got = ingest.ingested(spark, str(tmp_path / "nothing-yet"), ingest.MOVIE_SCHEMA)
    assert got.count() == 0 and got.columns == ["movieId", "title", "genres"]


def test_film_stats_equal_the_batch_over_every_prefix(spark, data_dir, tmp_path):
    folder = table_dirs(data_dir, ("odd",))[0]
    ratings = load_ratings(spark, folder)
    files = _chunks(spark, ratings, str(tmp_path / "staged"), 4)
    incoming, run = str(tmp_path / "in"), str(tmp_path)
    os.makedirs(incoming)

    def start():
        source = stats.parquet_stream(spark, incoming, ratings.schema)
        return stats.start_rating_stats(source, "movieId", f"{run}/films", f"{run}/ckpt",
                                        compact_every=3)

    query = start()
    try:
        for i, f in enumerate(files, start=1):
            shutil.copy(f, os.path.join(incoming, os.path.basename(f)))
            query.processAllAvailable()
            prefix = spark.read.parquet(*files[:i])
            assert multiset(stats.current_stats_with_mean(spark, f"{run}/films", "movieId")) == \
                multiset(films.movie_rating_stats(prefix)), i
            if i == 2:
                query.stop()
                query = start()
    finally:
        query.stop()


def test_a_file_older_than_a_week_is_still_loaded(spark, tmp_path):
    folder, day = tmp_path / "late", 86_400
    os.makedirs(folder)

    def deliver(name, user, age):
        (folder / name).write_text(f"u,m,s,t\n{user},1,4.5,1\n")
        then = time.time() - age * day
        os.utime(folder / name, (then, then))

    def load():
        query = ingest.start_rating_ingest(
            spark, str(folder), str(tmp_path / "table"), str(tmp_path / "ckpt"), trigger={"availableNow": True}
        )
        query.awaitTermination()
        return sorted(r.userId for r in ingest.ingested(spark, str(tmp_path / "table"), RATING_SCHEMA).collect())

    deliver("new.csv", 1, 0)
    assert load() == [1]
    deliver("old.csv", 2, 10)
    assert load() == [1, 2]
