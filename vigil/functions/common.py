"""Column expressions for JSON, timestamps, text and ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time, with optional seconds and fraction, and a Z or numeric offset.
ISO_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?(Z|[+-]\d{2}(?::?\d{2})?)$"
)
# White space as code points up to U+0020.
WS_CLASS = r"[\x{0000}-\x{0020}]"


def iso_instant(text: Column) -> Column:
    """Parse ISO-8601 instant text; anything else (bare dates, junk) is null."""
    part = [F.regexp_extract(text, ISO_INSTANT_PATTERN, i) for i in (1, 2, 3)]
    seconds = F.when(part[1] == "", ":00").otherwise(part[1])
    offset = F.when(F.length(part[2]) == 3, F.concat(part[2], F.lit(":00"))).otherwise(part[2])
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(F.concat(part[0], seconds, offset)))


def _marked(text: Column) -> tuple[Column, Column]:
    """A mark that can't be in ``text`` by chance, as a number and as text."""
    mark = F.xxhash64(text)
    return mark, mark.cast("string")


def json_object(text: Column) -> Column:
    """The text as a variant if it is one JSON object and nothing else, else null.

    JSON readers stop after the first value. A mark written behind the text is
    only found if nothing in the text ended the reading before.
    """
    mark, written = _marked(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), written, F.lit("]")))
    alone = F.try_variant_get(whole, "$[1]", "bigint") == mark
    return F.when(text.rlike(r"^[ \t\r\n]*\{") & alone, F.try_variant_get(whole, "$[0]", "variant"))


def is_json_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else; NaN and Infinity count as numbers."""
    mark, written = _marked(text)
    read = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"mark":'), written, F.lit("}")), "mark bigint",
        {"allowSingleQuotes": "false"})
    return text.rlike(r"^[ \t\r\n]*\{") & F.coalesce(read["mark"] == mark, F.lit(False))


def instant(value: dt.datetime) -> Column:
    """A fixed time as a literal; naive values are UTC, whatever the machine's zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    since = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)).cast("bigint"))


def start_of_day(days: int) -> Column:
    """Midnight UTC of a day, given as days since 1970, also beyond year 9999."""
    return F.timestamp_micros(F.lit(days * 86_400_000_000).cast("bigint"))


def ws_trim(text: Column) -> Column:
    """Remove leading and trailing code points up to U+0020."""
    return F.regexp_replace(text, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(text: Column) -> Column:
    """True when the text holds only code points up to U+0020."""
    return text.rlike(rf"^{WS_CLASS}*$")


def arrival_order(
    arrived_at: str = "arrived_at",
    partition: str = "topic_partition",
    offset: str = "msg_offset",
) -> Column:
    """A sortable struct giving the arrival order of a message."""
    return F.struct(
        F.col(arrived_at).alias("a"), F.col(partition).alias("p"), F.col(offset).alias("o")
    )


def stable_id(*cols: Column) -> Column:
    """A deterministic id from natural-key columns, so reruns agree."""
    parts = [F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]
    return F.sha2(F.concat_ws("\u001f", *parts), 256)


def utc_iso(ts: Column) -> Column:
    """ISO-8601 UTC text with microseconds, as messages carry it."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
