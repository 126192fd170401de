"""Application log lines read into typed fields, whether written as JSON or as classic text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXTS = ["level", "service", "thread", "logger", "msg"]
OPTIONAL = ["host", "trace_id"]
FIELDS = ["event_time", *TEXTS, *OPTIONAL]

#: ``2026-03-03 01:03:36,583 INFO [thread] logger - [service] message``; the message may hold newlines.
TEXT_LINE = (r"(?s)^((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d,\d{3}) (\S+) +\[([^\]]*)\] (\S+) - \[([^\]]*)\] (.*)$")
_GROUPS = {"level": 2, "thread": 3, "logger": 4, "service": 5, "msg": 6}

#: Epoch milliseconds of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def may_hold(line: Column, word: str) -> Column:
    """Whether a log line can hold ``word`` (ASCII letters) in a field: as it stands, or in a JSON string with ``\\u`` escapes."""
    return line.contains(word) | line.contains("\\u")


def json_line(line: Column) -> Column:
    """A line that may be a JSON object, parsed into an array of what it holds; null for any other line."""
    # Inside brackets, anything after the object makes the line invalid instead of being ignored.
    whole = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    return F.when(F.ltrim(line, F.lit(" \t\n\r")).startswith("{"), whole)


def json_log_fields(whole: Column) -> Column:
    """``FIELDS`` of a ``json_line`` with one object, an integer ``ts`` and all of ``TEXTS`` as strings, else null."""
    def member(name: str, kind: str, to: str) -> Column:
        value = F.try_variant_get(whole, f"$[0].{name}", "variant")
        return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(value, "$", to))

    ms = member("ts", "BIGINT", "long")
    texts = {name: member(name, "STRING", "string") for name in TEXTS + OPTIONAL}
    complete = ms.between(FIRST_MS, LAST_MS) & F.try_variant_get(whole, "$[1]", "variant").isNull()
    for name in TEXTS:
        complete &= texts[name].isNotNull()
    return F.when(complete, F.struct(F.timestamp_millis(ms).alias("event_time"), *(texts[n].alias(n) for n in texts)))


def text_log_fields(line: Column, tz: str = "Asia/Shanghai") -> Column:
    """``FIELDS`` of a classic text line whose time is local to ``tz``, else null; it names no host or trace."""
    part = F.split(F.regexp_extract(line, TEXT_LINE, 1), "[^0-9]")
    number = [F.get(part, i).try_cast("int") for i in range(7)]
    seconds = (number[5] + number[6] / F.lit(1000)).cast("decimal(8,3)")
    time = F.try_make_timestamp(*number[:5], seconds, F.lit(tz))
    return F.when(line.rlike(TEXT_LINE) & time.isNotNull(), F.struct(
        time.alias("event_time"), *(F.regexp_extract(line, TEXT_LINE, _GROUPS[n]).alias(n) for n in TEXTS),
        *(F.lit(None).cast("string").alias(n) for n in OPTIONAL)))


def log_fields(line: Column, whole: Column, tz: str = "Asia/Shanghai") -> Column:
    """``FIELDS`` of a log line of either form, given its ``json_line``; null for truncated or foreign lines and impossible times."""
    return F.coalesce(json_log_fields(whole), text_log_fields(line, tz))
