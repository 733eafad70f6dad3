"""Bring chats of different layouts into one training format, in Spark SQL alone.

A record is a variant or JSON.  The paths of its nested fields, hashed, are its layout's
fingerprint; a declarative mapping per fingerprint turns it into canonical turns.
Turns are then written with marks around them:

    [INST]role
    text[/INST]        what the model reads
    <s>text</s>        what the assistant says and the model learns

A mark spelled out inside a text gets a backslash behind its first character, and
one more if it has some already, so reading the format back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ASSISTANT = "assistant"
TURNS = "array<struct<role: string, text: string>>"
_SCALARS = r": (STRING|VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|DATE|BINARY|TIMESTAMP(_NTZ)?|DECIMAL\(\d+, ?\d+\))"
_INSIDE = r"([\[<])(\\*)(/?(?:INST\]|s>))"
_ESCAPED = r"([\[<])\\(\\*)(/?(?:INST\]|s>))"
_TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>"

# Field paths of each known layout, and its turns as an expression over the record.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": """
        transform(variant_get(record, '$.messages', 'array<struct<role: string, content: string>>'),
            m -> struct(m.role AS role, m.content AS text))""",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": """
        transform(variant_get(record, '$.conversations', 'array<struct<`from`: string, value: string>>'),
            m -> struct(CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END AS role,
                m.value AS text))""",
    "OBJECT<prompt, response>": """
        array(struct('user' AS role, variant_get(record, '$.prompt', 'string') AS text),
            struct('assistant' AS role, variant_get(record, '$.response', 'string') AS text))""",
    "OBJECT<input, instruction, output>": """
        array(struct('system' AS role, variant_get(record, '$.instruction', 'string') AS text),
            struct('user' AS role, variant_get(record, '$.input', 'string') AS text),
            struct('assistant' AS role, variant_get(record, '$.output', 'string') AS text))""",
}


def fingerprint(record: str = "record") -> Column:
    """The hash of a record's nested field paths, whatever the values' types."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), _SCALARS, ""))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Replace the column ``record``, a variant or JSON, by ``layout`` and ``turns``.

    Null roles and texts become empty.  Invalid JSON and unknown layouts keep
    their row and fingerprint with null turns, so that nothing is lost unseen.  Spark
    parses no JSON with a text above 20 million characters; variants have no such limit.
    """
    if isinstance(records.schema["record"].dataType, StringType):
        records = records.withColumn("record", F.try_parse_json("record"))
    parsed = records.withColumn("layout", fingerprint())
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(paths)), F.expr(mapping)).otherwise(turns)
    filled = lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text"))
    return parsed.withColumn("turns", turns).withColumn("turns", F.transform("turns", filled)).drop("record")


def format_turns(turns: str = "turns") -> Column:
    """The marked-up text of canonical turns; null for null turns."""

    def marked(turn: Column) -> Column:
        text = F.regexp_replace(turn.text, _INSIDE, r"$1\\$2$3")
        heard = F.concat(F.lit("[INST]"), F.url_encode(turn.role), F.lit("\n"), text, F.lit("[/INST]"))
        return F.when(turn.role == ASSISTANT, F.concat(F.lit("<s>"), text, F.lit("</s>"))).otherwise(heard)

    return F.when(F.col(turns).isNotNull(), F.concat_ws("", F.transform(turns, marked)))


def read_turns(formatted: str) -> Column:
    """The canonical turns of a marked-up text."""

    def turn(marked: Column) -> Column:
        said = marked.startswith("<s>")
        line = F.instr(marked, "\n")
        role = F.url_decode(F.substring(marked, F.lit(7), F.greatest(line - 7, F.lit(0))))
        start = F.when(said, F.lit(4)).otherwise(line + 1)
        end = F.length(marked) - F.when(said, F.lit(4)).otherwise(F.lit(7))
        text = F.regexp_replace(F.substring(marked, start, end - start + 1), _ESCAPED, "$1$2$3")
        return F.struct(F.when(said, F.lit(ASSISTANT)).otherwise(role).alias("role"), text.alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def describe_chats(chats: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, read back from ``formatted``.

    The loss mask covers what stands between <s> and </s>; ``loss_sha256`` digests
    that text without escapes, one assistant turn after the other.
    """
    read = chats.withColumn("turns", read_turns("formatted"))
    whole = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    learned = F.concat_ws("", F.transform(F.filter("turns", lambda t: t.role == ASSISTANT), lambda t: t.text))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
