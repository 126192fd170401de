"""Text decoding and tokenizing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed sequence with U+FFFD.

    A bare cast to string would keep invalid bytes, and ``decode`` fails on
    them; ``make_valid_utf8`` follows the Unicode substitution practice.
    Null stays null and empty bytes give an empty string.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def is_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def words(line: Column | str) -> Column:
    """Split a line at every space U+0020 only, dropping empty tokens.

    Tabs, newlines and other white space stay inside words; case is kept.
    """
    return F.filter(F.split(_col(line), " ", -1), lambda w: w != F.lit(""))


# A classic text log line starts with its local time: yyyy-MM-dd HH:mm:ss,SSS.
TEXT_LOG_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}),(\d{3})"


def log_event_ms(line: Column | str, tz: str = "Asia/Shanghai") -> Column:
    """Epoch milliseconds at which the application wrote a log line, or null.

    JSON lines carry it as the top-level number ``ts``; classic text lines
    start with a local time in zone ``tz``.  Truncated JSON, impossible dates and
    lines without either give null.
    """
    text = _col(line)
    json_ms = F.get_json_object(text, "$.ts").try_cast("long")
    part = [F.regexp_extract(text, TEXT_LOG_TIME, i) for i in range(1, 8)]
    seconds = (part[5].cast("int") + part[6].cast("int") / F.lit(1000)).cast("decimal(8,3)")
    local = F.try_make_timestamp(part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
                                 part[3].cast("int"), part[4].cast("int"), seconds, F.lit(tz))
    text_ms = F.when(text.rlike(TEXT_LOG_TIME), F.unix_millis(local))
    return F.coalesce(json_ms, text_ms)
