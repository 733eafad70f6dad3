"""Find secrets in texts: by pattern, and by how little a dictionary explains them.

Passwords and tokens that follow a telling name, cloud access keys and long hex
strings are found by pattern.  Other strings near words like "credential" are
measured: each is compressed with Zstandard, primed with the text around it and
with common identifiers.  Names and values that appear nearby cost a few bytes;
a string that stays as long as a random one of the same characters is reported as
novel.  Secrets may go on over several lines, as private keys do.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelscope.sources.tables import load_table

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE, LEAST_ACCESS = 6, 20

CONTEXT = re.compile(r"auth|bearer|credential|passphrase|passw|private|pwd|(?:access|api).?key|secret|token|signature", re.I)
CANDIDATE = re.compile(r"(?<![\w+/=-])(?=[\w+/=-]*[0-9])(?=[\w+/=-]*[A-Za-z])[\w+/=-]{16,}", re.A)
# What may stand between two lines of one secret: no letters or digits but escaped line ends.
BETWEEN = re.compile(r"(?:\\[nrt]|[^\w\\])*\\?", re.A)
# The last line of a key can be short.
KEY_END = "-----END"
LAST_LINE = re.compile(r"(?:\\[nrt]|[^\w\\])*?([\w+/=]+)(?=(?:\\[nrt]|[^\w\\-])*" + KEY_END + ")", re.A)
REACH = 60
AROUND = 2000
NOVEL_SHARE = 0.8
IDENTIFIERS = (
    "authorization bearer credentials username password passphrase private public access_key_id "
    "secret_access_key client_secret client_id session_token refresh_token signature certificate "
    "localhost example placeholder changeme your_api_key_here development production version "
    "0123456789abcdef ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz"
)
SCAN_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"


def marginal_shares(values: list[str], around: str, identifiers: str = IDENTIFIERS) -> list[float]:
    """Bytes that each of ``values`` adds to its surroundings when compressed, per byte."""
    primer = zstandard.ZstdCompressionDict(
        (identifiers + around).encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    packer = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False)
    empty = len(packer.compress(b""))
    raws = [value.encode("utf-8", "replace") for value in values]
    return [(len(packer.compress(raw)) - empty) / max(len(raw), 1) for raw in raws]


def is_novel(value: str, around: str) -> bool:
    """Whether ``value`` stays nearly as long as a random string of its characters."""
    alike = "".join(random.Random(0).choices(sorted(set(value)), k=len(value)))
    share, random_share = marginal_shares([value, alike], around)
    return share >= NOVEL_SHARE * min(random_share, 1)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the fixed patterns, in order."""
    spans, low = [], text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def novel_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Incompressible strings close behind a telling word, outside ``known`` spans.

    A string that only blanks and marks separate from a secret before it belongs to it.
    """
    hints, found, secret_end = [hint.end() for hint in CONTEXT.finditer(text)], [], -1
    for m in CANDIDATE.finditer(text, hints[0]) if hints else ():
        goes_on = secret_end >= 0 and m.start() <= secret_end + REACH and BETWEEN.fullmatch(text, secret_end, m.start())
        if not goes_on and m.start() > hints[bisect_right(hints, m.start()) - 1] + REACH:
            continue
        met = [b for a, _, b in known if a < m.end() and m.start() < b]
        if met:
            secret_end = max(met)
        elif is_novel(m[0], text[max(0, m.start() - AROUND) : m.start()] + text[m.end() : m.end() + AROUND]):
            found.append((m.start(), 3, m.end()))
            secret_end = m.end()
        else:
            continue
        closed = text.find(KEY_END, secret_end, secret_end + 2 * REACH) >= 0
        last = closed and LAST_LINE.match(text, secret_end, secret_end + 2 * REACH)
        if last and not any(a < last.end(1) and last.start(1) < b for a, _, b in known):
            found.append((last.start(1), 3, last.end(1)))
    return sorted(set(found))


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """All spans of a whole text as (start, kind, end) in code points, end exclusive."""
    base = base_spans(text or "")
    return sorted(base + novel_spans(text or "", base))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every text of ``docs`` (doc_id, text), one row per row.

    ``spans`` lists kind:start:end by start, then kind; ``base_sha256`` digests the
    pattern spans alone.  Null and empty texts have no spans.  Other columns are
    ignored; an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = secret_spans(text.as_py())
                named = [f"{KINDS[k]}:{a}:{b}" for a, k, b in spans]
                base = ",".join(n for n, (_, k, _) in zip(named, spans) if k < 3)
                counts = [sum(k == kind for _, k, _ in spans) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(named)))
            if rows:
                *counts, digests, named = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests), pa.array(named)],
                    names=[f.split()[0] for f in SCAN_SCHEMA.split(", ")],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, SCAN_SCHEMA)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``mark``; null stays null."""

    def redacted(text: str | None) -> str | None:
        parts, at = [], 0
        for start, _, end in secret_spans(text):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.arrow_udf(StringType())
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(t.as_py()) for t in texts], pa.string())

    return docs.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, digest and all spans."""
    return scan_secrets(load_table(spark, folder, "documents"))
