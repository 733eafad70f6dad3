"""The densest group of users and films against all groups, and against a planted one."""

import itertools
import math
import random

import pytest

from reelscope.plans.rings import rating_ring
from tests.conftest import make_ratings


def density(links, weight, users, films):
    inside = sum(weight[m] for u, m in links if u in users and m in films)
    return inside / (len(users) + len(films))


def weights(links):
    return {m: 1 / math.log(5 + sum(film == m for _, film in links)) for _, m in links}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_no_group_is_much_denser(spark, seed):
    draw = random.Random(seed)
    data = [(draw.randrange(7), draw.randrange(100, 106), draw.choice(["5.0", "5.0", "4.5"]), 0) for _ in range(34)]
    data += data[:9] + [(None, 100, "5.0", 0), (1, None, "5.0", 0), (1, 100, None, 0)]
    found = rating_ring(make_ratings(spark, data)).collect()
    links = {(u, m) for u, m, s, _ in data if s == "5.0" and None not in (u, m)}
    weight = weights(links)
    users, films = {u for u, _ in links}, {m for _, m in links}
    subsets = lambda s: (set(c) for n in range(len(s) + 1) for c in itertools.combinations(s, n))
    best = max(density(links, weight, u, m) for u in subsets(users) for m in subsets(films) if u or m)
    ring = {kind: {r.id for r in found if r.kind == kind} for kind in ("user", "film")}
    assert density(links, weight, ring["user"], ring["film"]) >= 0.95 * best
    for r in found:
        own = [link for link in links if link[r.kind == "film"] == r.id]
        assert r.all_links == len(own)
        assert r.links == sum(u in ring["user"] and m in ring["film"] for u, m in own)


def test_a_ring_among_fans_of_a_popular_film_is_found(spark):
    # Made-up accounts 900 to 911 push films 50 to 59; everybody likes film 1.
    draw = random.Random(5)
    data = [(u, 1, "5.0", 0) for u in range(600)] + [(7, draw.randrange(2, 400), "5.0", 0) for _ in range(300)]
    data += [(draw.randrange(600), draw.randrange(2, 400), "5.0", 0) for _ in range(900)]
    data += [(u, m, "5.0", 0) for u in range(900, 912) for m in range(50, 60)]
    found = {(r.kind, r.id) for r in rating_ring(make_ratings(spark, data)).collect()}
    assert found == {("user", u) for u in range(900, 912)} | {("film", m) for m in range(50, 60)}


def test_without_top_scores_there_is_no_ring(spark):
    assert rating_ring(make_ratings(spark, [(1, 1, "4.5", 0), (None, 1, "5.0", 0)])).collect() == []
