"""The six metrics, and the run that evaluates a chosen list of them.

Metric ids and headings:

1. Best films by overall rating          - :func:`best_films`
2. Most rated films                      - :func:`most_rated_films`
3. Global ratings given by each user per category - :func:`user_genre_ratings`
4. Users giving the lowest ratings       - :func:`lowest_rating_users`
5. Genres by average rating              - :func:`genre_ratings`
6. Genres combinations                   - :func:`genre_combinations`

:func:`run_metrics` checks every requested id first, evaluates each distinct
metric once, writes each result as its own Parquet table, and renders all of
them as numbered report lines (also written as text).  A user's own metric -
any function of (movies, ratings) returning a DataFrame - runs through the
same path when passed in ``extra``.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from reelscope.functions.report import header_line, row_line
from reelscope.operators.ordering import ORDER, number_rows, tag_order
from reelscope.operators.genres import genre_stats_from_film_stats
from reelscope.operators.stats import ROWS, rating_stats
from reelscope.plans.films import (
    best_films,
    most_rated_films,
    most_rated_films_from_counts,
    ranked_films_from_stats,
)
from reelscope.plans.genres import (
    genre_combinations,
    genre_ratings,
    genre_ratings_from_stats,
)
from reelscope.plans.users import (
    active_from_stats,
    lowest_rating_users,
    lowest_rating_users_from_stats,
    first_user_genre_rows,
    user_genre_ratings,
)
from reelscope.sources.csv import scan_movies, scan_ratings
from reelscope.sources.report import write_report_text

MetricFunction = Callable[[DataFrame, DataFrame], DataFrame]


class RunInputs:
    """The tables of one run, with statistics several metrics share.

    Per-film and per-user statistics (rows, scores, score sum) are computed
    at most once per run and written under ``folder``, so the metrics that
    need them read a small table instead of each scanning the rating table
    again, and a lost executor never recomputes them.
    """

    def __init__(self, movies: DataFrame, ratings: DataFrame, folder: str):
        self.movies = movies
        self.ratings = ratings
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}
        self._locks = {"film_stats": threading.Lock(), "user_stats": threading.Lock()}

    def _written(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        # metrics may run in parallel threads: the first one computes, the rest wait
        with self._locks[name]:
            if name not in self._tables:
                path = os.path.join(self.folder, name)
                build().write.parquet(path)
                self._tables[name] = self.movies.sparkSession.read.parquet(path)
            return self._tables[name]

    @property
    def film_stats(self) -> DataFrame:
        return self._written("film_stats", lambda: rating_stats(self.ratings, "movieId"))

    @property
    def user_stats(self) -> DataFrame:
        return self._written("user_stats", lambda: rating_stats(self.ratings, "userId"))


@dataclass(frozen=True)
class Metric:
    """A table-level metric: a heading and a function of (movies, ratings).

    The function returns its result in report order (sorted, possibly
    limited).  ``shared``, when given, computes the same result from a
    :class:`RunInputs`, reusing statistics other metrics of the run need too.
    """

    heading: str
    compute: MetricFunction
    shared: Callable[[RunInputs], DataFrame] | None = None


def _user_genre_ratings(run: RunInputs) -> DataFrame:
    return first_user_genre_rows(run.movies, run.ratings, active_from_stats(run.user_stats), 20)


# The six metrics by id, each with the heading its report section carries.
METRICS: dict[str, Metric] = {
    "1": Metric(
        "Best films by overall rating",
        lambda m, r: best_films(m, r),
        lambda run: ranked_films_from_stats(run.movies, run.film_stats, 5000, 10, True),
    ),
    "2": Metric(
        "Most rated films",
        lambda m, r: most_rated_films(m, r),
        lambda run: most_rated_films_from_counts(
            run.movies, run.film_stats.select("movieId", F.col(ROWS).alias("times_rated"))
        ),
    ),
    "3": Metric(
        "Global ratings given by each user per category",
        lambda m, r: user_genre_ratings(m, r),
        _user_genre_ratings,
    ),
    "4": Metric(
        "Users giving the lowest ratings",
        lambda m, r: lowest_rating_users(r),
        lambda run: lowest_rating_users_from_stats(run.user_stats),
    ),
    "5": Metric(
        "Genres by average rating",
        lambda m, r: genre_ratings(m, r),
        lambda run: genre_ratings_from_stats(
            genre_stats_from_film_stats(run.film_stats, run.movies)
        ),
    ),
    "6": Metric("Genres combinations", lambda m, r: genre_combinations(m, r)),
}

DEFAULT_IDS = ("1", "2", "3", "4", "5", "6")

REPORT_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("metric", StringType(), False),
        StructField("heading", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("line", StringType(), True),
    ]
)


def resolve_metrics(
    ids: Iterable[str] = DEFAULT_IDS,
    extra: Mapping[str, Metric | MetricFunction] | None = None,
) -> list[tuple[str, Metric]]:
    """Trim the requested ids and look them all up before anything runs.

    Order and repeats are kept.  Raises ``ValueError`` naming every unknown id, or if there are none at all.
    """
    known: dict[str, Metric] = dict(METRICS)
    for name, metric in (extra or {}).items():
        known[name] = metric if isinstance(metric, Metric) else Metric(name, metric)
    trimmed = [str(i).strip() for i in ids]
    if not trimmed:
        raise ValueError("no metric ids given")
    unknown = [i for i in trimmed if i not in known]
    if unknown:
        raise ValueError(f"unknown metric id(s): {', '.join(unknown)}")
    return [(i, known[i]) for i in trimmed]


def rendered_rows(result: DataFrame, position: int, metric: str, heading: str) -> DataFrame:
    """One unnumbered report line per row of a written result (with its order tag)."""
    columns = [c for c in result.columns if c != ORDER]
    return result.select(
        F.lit(position).cast("int").alias("position"),
        F.lit(metric).alias("metric"),
        F.lit(heading).alias("heading"),
        row_line(result, columns).alias("line"),
        ORDER,
    )


def run_metrics(
    movies: DataFrame,
    ratings: DataFrame,
    output: str,
    ids: Iterable[str] = DEFAULT_IDS,
    extra: Mapping[str, Metric | MetricFunction] | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Evaluate the requested metrics and return their report lines.

    Distinct metrics are independent Spark jobs; up to ``parallel`` of them
    are submitted at once, so small final stages of one overlap with the
    scans of another.

    Writes under ``output``, which must not exist yet: ``shared`` (per-film
    and per-user statistics, when a requested metric needs them),
    ``results/<id>`` (one Parquet table per distinct metric, with its order
    tag), ``lines`` (the report lines as Parquet) and ``report`` (the lines
    as text).  Returns the written lines: position,
    metric, heading, line_no, line.
    """
    requested = resolve_metrics(ids, extra)
    spark = movies.sparkSession
    run = RunInputs(movies, ratings, os.path.join(output, "shared"))
    distinct = dict(requested)
    written = {i: os.path.join(output, "results", _safe_name(i)) for i in distinct}

    def evaluate(metric_id: str) -> None:
        metric = distinct[metric_id]
        result = metric.shared(run) if metric.shared else metric.compute(movies, ratings)
        tag_order(result).write.parquet(written[metric_id])

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(distinct)))) as pool:
        for done in [pool.submit(evaluate, i) for i in distinct]:
            done.result()
    headers = []
    rendered = None
    for position, (metric_id, metric) in enumerate(requested, start=1):
        result = spark.read.parquet(written[metric_id])
        columns = [c for c in result.columns if c != ORDER]
        headers.append((position, metric_id, metric.heading, 1, header_line(columns)))
        part = rendered_rows(result, position, metric_id, metric.heading)
        rendered = part if rendered is None else rendered.unionByName(part)
    numbered = number_rows(rendered, "line_no", start=2, within=["position"]).select(
        "position", "metric", "heading", "line_no", "line"
    )
    lines = spark.createDataFrame(headers, REPORT_SCHEMA).unionByName(numbered)
    lines_path = os.path.join(output, "lines")
    lines.write.parquet(lines_path)
    written_lines = spark.read.parquet(lines_path)
    write_report_text(written_lines, os.path.join(output, "report"))
    return written_lines


def metrics_report(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    ids: Iterable[str] = DEFAULT_IDS,
    **options: str,
) -> DataFrame:
    """The whole run from CSV files: scan both, evaluate ``ids``, write the report.

    Ids are checked before any file is read; ``options`` go to both CSV scans.
    """
    ids = list(ids)
    resolve_metrics(ids)
    movies = scan_movies(spark, movies_path, **options)
    ratings = scan_ratings(spark, ratings_path, **options)
    return run_metrics(movies, ratings, output, ids)


def _safe_name(metric_id: str) -> str:
    return "metric_" + "".join(ch if ch.isalnum() else f"_{ord(ch):x}_" for ch in metric_id)
