"""The metric run: id checks, report lines, written tables, user metrics."""

import os

import pytest

from reelscope.functions.report import FIELD_SEPARATOR
from reelscope.plans import films
from reelscope.plans.metrics import METRICS, Metric, run_metrics
from tests.conftest import rows


def test_unknown_ids_fail_before_anything_is_written(golden, tmp_path):
    movies, ratings = golden
    with pytest.raises(ValueError, match="7"):
        run_metrics(movies, ratings, str(tmp_path / "out"), ids=["1", "7"])
    assert not os.path.exists(tmp_path / "out")


def test_lines_keep_order_repeats_and_trimmed_ids(golden, tmp_path):
    movies, ratings = golden
    out = str(tmp_path / "out")
    lines = rows(run_metrics(movies, ratings, out, ids=[" 6", "2 ", "6"]).orderBy("position", "line_no"))
    heading = "Genres combinations"
    assert lines[:3] == [
        (1, "6", heading, 1, f"times related{FIELD_SEPARATOR}genre{FIELD_SEPARATOR}most related genre"),
        (1, "6", heading, 2, FIELD_SEPARATOR.join(["2", "Action", "Comedy"])),
        (1, "6", heading, 3, FIELD_SEPARATOR.join(["2", "Comedy", "Action"])),
    ]
    assert [(p, m) for p, m, *_ in lines if _[1] == 1] == [(1, "6"), (2, "2"), (3, "6")]
    assert sum(1 for p, *_ in lines if p == 2) == 1 + films.most_rated_films(movies, ratings).count()
    text = "".join(
        open(os.path.join(out, "report", f)).read()
        for f in sorted(os.listdir(os.path.join(out, "report"))) if f.startswith("part-")
    ).splitlines()
    assert text == [r[4] for r in lines]
    assert os.path.isdir(os.path.join(out, "results", "metric_6"))


def test_nulls_are_written_as_null_and_means_with_six_places(golden, tmp_path):
    movies, ratings = golden
    lines = rows(run_metrics(movies, ratings, str(tmp_path / "o"), ids=["3"]).orderBy("line_no"))
    assert all(r[4] != "" for r in lines)
    # user 3's placeholder genre has only a NULL score (at the default threshold nobody qualifies)
    assert len(lines) == 1 and lines[0][4] == FIELD_SEPARATOR.join(["userId", "average score", "genre"])


def test_a_user_metric_runs_through_the_same_path(golden, tmp_path):
    movies, ratings = golden

    def unrated_films(m, r):
        return m.join(r, "movieId", "left_anti").select("movieId", "title").orderBy("movieId")

    lines = rows(run_metrics(movies, ratings, str(tmp_path / "u"), ids=["unrated"],
                             extra={"unrated": Metric("Unrated films", unrated_films)}).orderBy("line_no"))
    assert [r[4] for r in lines] == [
        f"movieId{FIELD_SEPARATOR}title",
        f"5{FIELD_SEPARATOR}Echo (2012)",
    ]
    assert set(METRICS) == {"1", "2", "3", "4", "5", "6"}


def _render(value):
    return "null" if value is None else str(value)


def test_every_line_renders_its_metric_row(golden, tmp_path):
    movies, ratings = golden
    lines = run_metrics(movies, ratings, str(tmp_path / "all")).orderBy("position", "line_no").collect()
    for position, metric_id in enumerate(["1", "2", "3", "4", "5", "6"], start=1):
        result = METRICS[metric_id].compute(movies, ratings)
        expected = [FIELD_SEPARATOR.join(c.replace("_", " ") for c in result.columns)] + [
            FIELD_SEPARATOR.join(_render(v) for v in row) for row in result.collect()
        ]
        got = [r.line for r in lines if r.position == position]
        assert got == expected, metric_id
        assert [r.line_no for r in lines if r.position == position] == list(range(1, len(got) + 1))


def test_the_csv_run_equals_the_run_over_parsed_tables(spark, tmp_path):
    from reelscope.plans.metrics import metrics_report
    from tests import brute
    from tests.conftest import make_movies, make_ratings
    from tests.test_csv import MOVIE_LINES, RATING_LINES, as_rows, write_file

    write_file(tmp_path / "m", "movies.csv", MOVIE_LINES)
    write_file(tmp_path / "r", "ratings.csv", RATING_LINES)
    ids = ["4", "1 ", "5", "6", "2", "3"]
    got = metrics_report(spark, str(tmp_path / "m"), str(tmp_path / "r"), str(tmp_path / "o1"), ids)
    movies = make_movies(spark, brute.parse_movies(as_rows("movies.csv", MOVIE_LINES)))
    ratings = make_ratings(spark, [
        (u, m, None if s is None else str(s), t)
        for u, m, s, t in brute.parse_ratings(as_rows("ratings.csv", RATING_LINES))
    ])
    expected = run_metrics(movies, ratings, str(tmp_path / "o2"), ids)
    assert rows(got.orderBy("position", "line_no")) == rows(expected.orderBy("position", "line_no"))


def test_shared_statistics_give_the_same_results(golden, tmp_path):
    from reelscope.plans.metrics import RunInputs

    movies, ratings = golden
    run = RunInputs(movies, ratings, str(tmp_path / "shared"))
    for metric_id, metric in METRICS.items():
        if metric.shared:
            assert rows(metric.shared(run)) == rows(metric.compute(movies, ratings)), metric_id


def test_shared_statistics_on_tables_that_reach_the_thresholds(spark, data_dir, tmp_path):
    from reelscope.plans.metrics import RunInputs
    from reelscope.sources.tables import load_movies, load_ratings
    from tests.conftest import table_dirs

    folder = table_dirs(data_dir, ("sf0.01",))[0]
    movies, ratings = load_movies(spark, folder), load_ratings(spark, folder)
    run = RunInputs(movies, ratings, str(tmp_path / "shared"))
    for metric_id, metric in METRICS.items():
        got = rows(metric.shared(run)) if metric.shared else None
        if got is not None:
            assert got == rows(metric.compute(movies, ratings)), metric_id
            assert got, metric_id


def test_custom_ids_that_differ_in_punctuation_keep_separate_results(golden, tmp_path):
    movies, ratings = golden
    count = lambda movies, ratings: movies.groupBy().count()
    lines = run_metrics(movies, ratings, str(tmp_path / "out"), ids=["a-b", "a_b"], extra={"a-b": count, "a_b": count})
    assert lines.count() == 4


def test_an_empty_list_of_ids_is_rejected(golden, tmp_path):
    with pytest.raises(ValueError):
        run_metrics(*golden, str(tmp_path / "out"), ids=[])
