"""Surge alarms from a stream with late rows and a restart, against plain Python."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from reelscope.streaming import changelog, stats, surges
from tests.conftest import make_ratings, rows
from tests.test_streaming import _chunks, _feed


def expected(data, least=10, factor=5):
    days = Counter((m, t // 86_400) for _, m, _, t in data if m is not None and t is not None)
    found = []
    for (film, day), count in days.items():
        before = sum(days[film, day - i] for i in range(1, 29))
        if count >= least and count * 28 >= factor * before:
            usual = (Decimal(before) / 28).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            found.append((film, day, count, format(usual, "f")))
    return sorted(found)


def test_alarms_follow_late_rows_and_restarts(spark, tmp_path):
    draw = random.Random(6)
    data = [(1, film, "4.0", 86_400 * day + draw.randrange(86_400)) for film in (1, 2) for day in range(-40, 40) for _ in range(draw.randrange(4))]
    data += [(2, 1, None, 86_400 * 5 + i) for i in range(30)] + [(3, 2, "1.0", 86_400 * 41)] * 10
    data += [(4, None, "1.0", 0)] * 12 + [(4, 1, "1.0", None)] * 12
    draw.shuffle(data)
    data += [(5, 3, "5.0", 86_400 * 9)] * 10
    late = [(5, 3, "5.0", 86_400 * 2)] * 60
    ratings = make_ratings(spark, data + late)
    assert expected(data) != expected(data + late)  # late rows withdraw the alarm of film 3, day 9
    incoming, path = str(tmp_path / "in"), str(tmp_path / "alarms")
    source = lambda: stats.parquet_stream(spark, incoming, ratings.schema)
    start = lambda: surges.start_surge_alarms(source(), path, str(tmp_path / "checkpoint"))
    files = _chunks(spark, make_ratings(spark, data), str(tmp_path / "one"), 3)
    _feed(files, incoming, [start], restart_after=2)
    assert sorted(rows(surges.current_surges(spark, path))) == expected(data)
    make_ratings(spark, late).coalesce(1).write.mode("append").parquet(incoming)
    _feed([], incoming, [start], restart_after=None)
    assert sorted(rows(surges.current_surges(spark, path))) == expected(data + late)


def test_counts_keep_one_row_per_film_and_day(spark, tmp_path):
    # Made-up ratings: ten batches of one film on two days, with snapshots in between.
    path = str(tmp_path / "alarms")
    for batch in range(10):
        data = spark.createDataFrame([(1, 5)] * 3 + [(1, 40 + batch % 2)], "movieId long, day long")
        for _ in range(2):  # a replayed batch counts once
            surges.write_surges(data, batch, path, surges.KEYS, 4, min_ratings=5, factor=5)
    assert sorted(rows(surges.current_surges(spark, path))) == [(1, 5, 30, "0.000000"), (1, 40, 5, "0.000000"), (1, 41, 5, "0.178571")]
    log = changelog.logged_rows(spark, f"{path}/counts")
    assert log.where("batch = 7").count() == 3 and log.count() == 7


def test_readers_list_only_batches_after_the_newest_snapshot(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "log")
    for batch in range(5):
        changed = spark.createDataFrame([(batch % 2, batch)], "key long, value long")
        changelog.write_batch(changed, batch, path, ["key"], compact_every=3)
    listed, committed = [], changelog.committed_attempts

    def noted(session, folder, batch_id="*", kind=changelog.BATCH):
        found = committed(session, folder, batch_id, kind)
        listed.extend((kind, number) for number in found)
        return found

    monkeypatch.setattr(changelog, "committed_attempts", noted)
    assert sorted(rows(changelog.current(spark, path, ["key"]))) == [(0, 4), (1, 3)]
    assert listed == [(changelog.SNAPSHOT, 2), (changelog.BATCH, 3), (changelog.BATCH, 4)]
