"""Column functions: exact means, field validators, random CSV lines."""

import csv
import io
from decimal import Decimal
from hypothesis import strategies as st
from reelscope.functions.means import exact_mean


def test_means_round_half_up_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("24004.50"), 8000), (Decimal("-2.50"), 2), (Decimal("0.01"), 20000),
         (Decimal("-0.01"), 20000), (Decimal("2.00"), 3), (None, 0), (Decimal("1.00"), 0)],
        "s decimal(20,2), n bigint",
    )
    got = [r[0] for r in df.select(exact_mean("s", "n").cast("string")).collect()]
    assert got == ["3.000563", "-1.250000", "0.000001", "-0.000001", "0.666667", None, None]


def _line(values):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(values)
    return out.getvalue()


field = st.one_of(
    st.sampled_from(["", "1", "-3", "abc", "2.5", "3.456", "4294967296", "m7", " x ", 'a"b', "a,b", '""', "|"]),
    st.text(alphabet='ab ,"|1.-', max_size=6),
)
