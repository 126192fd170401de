"""Column expressions shared by batch and streaming jobs (all JVM-side built-ins)."""

from logtide.functions.documents import document_data, document_shape, wrap_document
from logtide.functions.text import decode_utf8, is_utf8, log_event_ms, words
from logtide.functions.ticks import parse_tick_line, tick_key_int
from logtide.functions.time import epoch_ms, event_time, local_day, local_hour, utc_floor, window_start

__all__ = [
    "decode_utf8", "document_data", "document_shape", "epoch_ms", "event_time", "is_utf8", "local_day",
    "local_hour", "log_event_ms", "parse_tick_line", "tick_key_int", "utc_floor", "window_start", "words",
    "wrap_document",
]
