"""Audiences against the best division that many starts find, and against hand-made tastes."""

import random

import numpy as np

from reelscope.plans.segments import audience_segments
from tests.conftest import make_movies, make_ratings

MOVIES = [(1, "A", "Drama| drama|"), (2, "B", "Comedy"), (3, "C", "Horror|Drama"), (4, "D", "(no genres listed)"), (5, "E", None), (1, "A", "War")]
GENRES = {1: {"drama", "war"}, 2: {"comedy"}, 3: {"horror", "drama"}, 4: set(), 5: set()}
NAMES = ["comedy", "drama", "horror", "war"]


def tastes(data):
    found = {}
    for user in {u for u, *_ in data}:
        own = [(m, float(s)) for u, m, s, _ in data if u == user]
        mean = sum(s for _, s in own) / len(own)
        parts = [[s - mean for m, s in own if g in GENRES[m]] for g in NAMES]
        found[user] = np.array([sum(p) / (len(p) + 5) for p in parts])
    return found


def cost(groups):
    return sum(((np.array(g) - np.mean(g, axis=0)) ** 2).sum() for g in groups)


def best_cost(points, count, starts=300):
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), count, replace=False)]
        for _ in range(30):
            near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(count)])
        best = min(best, cost([points[near == i] for i in set(near)]))
    return best


def segments(spark, data, path):
    found = audience_segments(make_ratings(spark, data), make_movies(spark, MOVIES), str(path))
    return {r.userId: r.segment for r in found.collect()}


def test_segments_are_near_the_best_division(spark, tmp_path):
    draw = random.Random(3)
    data = [(u, m, str(draw.randrange(1, 11) / 2), 0) for u in range(150) for m in GENRES if draw.random() < 0.7]
    found, expected = segments(spark, data, tmp_path / "described"), tastes(data)
    assert found.keys() == expected.keys()
    groups = [[expected[u] for u in found if found[u] == s] for s in range(1, 9)]
    assert [len(g) for g in groups] == sorted(map(len, groups), reverse=True) and groups[-1]
    assert cost(groups) <= 1.05 * best_cost(np.array(list(expected.values())), 8)
    described = {(r.segment, r.genre): r for r in spark.read.parquet(str(tmp_path / "described")).collect()}
    assert len(described) == 8 * len(NAMES)
    for s, group in enumerate(groups, start=1):
        for name, mean in zip(NAMES, np.mean(group, axis=0)):
            assert described[s, name].users == len(group) and abs(described[s, name].taste - mean) < 1e-9


def test_few_tastes_fill_all_segments(spark, tmp_path):
    same = [(u, 1, "4.0", 0) for u in range(9)] + [(9, 1, "5.0", 0), (9, 2, "1.0", 0)]
    assert set(segments(spark, same, tmp_path / "a").values()) == set(range(1, 9))
    assert sorted(segments(spark, same[:3], tmp_path / "b").values()) == [1, 2, 3]
    assert segments(spark, [], tmp_path / "c") == {}
