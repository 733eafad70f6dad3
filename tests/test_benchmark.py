"""The benchmark's core and split against plain Python."""

import random
from collections import Counter

from reelscope.plans import benchmark
from reelscope.plans.benchmark import rating_benchmark
from tests.conftest import make_ratings, rows


def expected(data, least):
    kept = [r for r in data if r[3] is not None]
    while True:
        users, films = Counter(r[0] for r in kept), Counter(r[1] for r in kept)
        left = [r for r in kept if users[r[0]] >= least and films[r[1]] >= least]
        if len(left) == len(kept):
            break
        kept = left
    times = sorted(r[3] for r in kept)
    last = [times[-(-len(times) * p // 100) - 1] if times else 0 for p in (80, 90)]
    name = lambda t: "train" if t <= last[0] else "validation" if t <= last[1] else "test"
    return sorted((u, m, f"{float(s):.2f}", t, name(t)) for u, m, s, t in kept)


def test_core_and_split_equal_brute_force(spark, tmp_path):
    draw = random.Random(4)
    # Film 0 is liked by everybody; a third of the rows fall into one second.
    pairs = {(u, 0) for u in range(60)} | {(draw.randrange(60), int(draw.random() ** 2 * 40)) for _ in range(700)}
    times = [None, 86_400 * 3, *range(-90_000, 400_000, 7_000)]
    data = [(u, m, "3.5", draw.choice(times) if draw.random() < 0.7 else 86_400 * 3) for u, m in sorted(pairs)]
    before = None
    for least in (1, 5, 7):
        path = str(tmp_path / str(least))
        found = rating_benchmark(make_ratings(spark, data), path, least)
        assert sorted(rows(found)) == expected(data, least)
        assert spark.read.parquet(f"{path}/test").count() == found.where("split = 'test'").count()
        again = rating_benchmark(found.drop("split"), path + "-again", least)
        assert sorted(rows(again)) == sorted(rows(found))
        members = {r.userId for r in found.collect()}
        assert before is None or members <= before
        before = members
    assert 0 < len(before) < 60


def test_without_a_core_there_are_no_rows(spark, tmp_path):
    assert rating_benchmark(make_ratings(spark, [(1, 1, "4.0", 5)]), str(tmp_path / "out")).collect() == []


def test_rows_that_all_stay_are_not_copied(spark):
    ratings = make_ratings(spark, [(1, 1, "2.0", 10), (2, 1, "4.0", 20)])
    assert benchmark.dense_core(ratings, 1) is ratings
