"""Structured Streaming entry points: each reads a topic or landed files as a
stream, applies the same transforms as the batch jobs, and writes through a
checkpointed sink so a restart neither repeats nor loses output."""

from logtide.streaming.delivery import (
    archive_topic,
    compact_archive,
    refused_documents,
    start_archive,
    start_bulk_index,
    start_cells,
    start_ingest_to_index,
    start_relational_rows,
    start_relay,
    start_word_summaries,
    word_summaries,
)
from logtide.streaming.tick_windows import open_tick_windows, start_tick_quarantine, start_tick_windows
from logtide.streaming.topic_ticks import start_topic_tick_window_sums

__all__ = [
    "archive_topic", "compact_archive", "open_tick_windows", "refused_documents", "start_archive", "start_bulk_index", "start_cells",
    "start_ingest_to_index", "start_relational_rows", "start_relay", "start_tick_quarantine", "start_tick_windows",
    "start_topic_tick_window_sums", "start_word_summaries", "word_summaries",
]
