"""Rating sessions against a walk over each user's sorted times, and their plan."""

import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from reelscope.plans import users
from tests.conftest import make_ratings, multiset


def walked_sessions(data, gap):
    """Sessions by walking every user's rows in time order."""
    by_user = defaultdict(list)
    for user, _, score, time in data:
        by_user[user].append((time, None if score is None else Decimal(score)))
    out = []
    for user, rows in by_user.items():
        timed = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
        groups, previous = [], None
        for row in timed:
            if previous is None or row[0] - previous > gap:
                groups.append([])
            groups[-1].append(row)
            previous = row[0]
        numbered = [(i + 1, g) for i, g in enumerate(groups)]
        untimed = [r for r in rows if r[0] is None]
        if untimed:
            numbered.append((None, untimed))
        for session, group in numbered:
            times = [t for t, _ in group if t is not None]
            scores = [s for _, s in group if s is not None]
            mean = None
            if scores:
                mean = (sum(scores) / len(scores)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            out.append((
                user, session, min(times, default=None), max(times, default=None),
                len(group), len(scores), mean,
            ))
    return out


# Made-up rows: gaps of exactly the limit and one more, equal times, repeated
# rows, times before 1970, a NULL user, NULL times and NULL scores.
EDGE_ROWS = [
    (1, 10, "4.0", 0), (1, 11, "3.5", 3600), (1, 12, "2.0", 7201), (1, 12, "2.0", 7201),
    (1, 13, None, 7201), (1, 14, "1.0", 10800), (1, 15, "5.0", None), (1, 16, None, None),
    (2, 10, "0.5", -7200), (2, 11, "1.5", -3601), (2, 12, "4.5", -1), (2, 13, "3.0", 3599),
    (2, 14, "3.0", 3600), (2, 15, "3.0", 7201),
    (None, 10, "2.5", 100), (None, 11, "3.5", 5000), (None, 12, "4.0", None),
    (3, 10, None, 50), (4, 10, "1.0", None),
]


def test_edge_rows_equal_the_walk(spark):
    got = users.user_rating_sessions(make_ratings(spark, EDGE_ROWS)).collect()
    assert multiset(got) == multiset(walked_sessions(EDGE_ROWS, 3600))
    by_key = {(r.userId, r.session): r for r in got}
    assert by_key[(1, 1)].session_end == 3600 and by_key[(1, 2)].ratings == 4
    assert by_key[(2, 1)].session_end == 3600 and by_key[(2, 1)].ratings == 5
    assert by_key[(2, 2)].session_start == 7201 and by_key[(1, None)].ratings == 2


def test_random_rows_equal_the_walk_for_several_gaps(spark):
    rng = random.Random(7)
    scores = [None, "0.5", "1.0", "2.5", "3.0", "4.5", "5.0"]
    data = []
    for _ in range(3000):
        user = rng.choice([None, 1, 2, 3, 4, 5, 6])
        time = None if rng.random() < 0.02 else rng.randrange(-5000, 60000, rng.choice([1, 7, 450]))
        data.append((user, rng.randrange(20), rng.choice(scores), time))
    data += data[:50]
    frame = make_ratings(spark, data).repartition(5)
    for gap in (1, 450, 3600, 86400):
        got = users.user_rating_sessions(frame, gap_seconds=gap).collect()
        assert multiset(got) == multiset(walked_sessions(data, gap)), gap


def test_a_gap_below_one_second_is_rejected(spark):
    with pytest.raises(ValueError):
        users.user_rating_sessions(make_ratings(spark, EDGE_ROWS), gap_seconds=0)


def test_sessions_are_numbered_over_per_bucket_aggregates(spark):
    plan = users.user_rating_sessions(make_ratings(spark, EDGE_ROWS))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[userId#\d+L?, bucket#\d+L\], functions=\[partial_min", text)
    assert "Window" in text
    assert text.count("Exchange hashpartitioning") == 2


def test_only_busy_accounts_are_added_up_before_the_shuffle_by_user(spark, monkeypatch):
    monkeypatch.setattr(users, "BUSY_ACCOUNT", 5)
    found = users.user_rating_sessions(make_ratings(spark, EDGE_ROWS))
    assert multiset(found) == multiset(walked_sessions(EDGE_ROWS, 3600))
    text = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in text and "LeftSemi" in text
