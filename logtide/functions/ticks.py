"""Strict parsing of ``key,millis`` tick lines.

A line is split at every comma, with no quoting and no trimming.  Field 1 is
the key, kept verbatim; field 2 is the event time in epoch milliseconds and
also the measure that windows sum.  Fields after the second are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII integer with optional sign, matched over the whole field (\z, unlike $,
# does not accept a trailing line terminator).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range a Spark timestamp can hold.
MIN_EVENT_MS = -62_135_596_800_000
MAX_EVENT_MS = 253_402_300_799_999

# Reasons a line is rejected, in the order they are checked.
REASONS = ("null_line", "missing_field", "bad_value", "out_of_time_range")


def parse_tick_line(line: Column | str) -> dict[str, Column]:
    """Parse a tick line into ``key``, ``raw``, ``ms`` and ``reason`` columns.

    ``reason`` is null for a valid line, else the first failing check:
    null_line, missing_field (fewer than two fields), bad_value (field 2 is not
    an ASCII integer within signed 64 bits) or out_of_time_range.  For invalid
    lines ``key``, ``raw`` and ``ms`` are null.
    """
    text = F.col(line) if isinstance(line, str) else line
    fields = F.split(text, ",", -1)
    raw_field = F.get(fields, 1)
    parsed = F.when(raw_field.rlike(INTEGER_TEXT), raw_field.try_cast("long"))
    reason = (
        F.when(text.isNull(), F.lit("null_line"))
        .when(F.size(fields) < 2, F.lit("missing_field"))
        .when(parsed.isNull(), F.lit("bad_value"))
        .when((parsed < MIN_EVENT_MS) | (parsed > MAX_EVENT_MS), F.lit("out_of_time_range"))
    )
    valid = reason.isNull()
    return {
        "key": F.when(valid, F.get(fields, 0)),
        "raw": F.when(valid, raw_field),
        "ms": F.when(valid, parsed),
        "reason": reason,
    }


def tick_key_int(key: Column | str) -> Column:
    """The key as a signed 32-bit integer when it is ASCII [+-]?[0-9]+ in range, else null."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.rlike(INTEGER_TEXT), k.try_cast("int"))
