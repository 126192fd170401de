"""Sources: stored tables, message topics and landed text files."""

from logtide.sources.landed import landed_lines, landed_lines_stream
from logtide.sources.tables import read_table
from logtide.sources.topics import RECORD_SCHEMA, topic_stream

__all__ = ["RECORD_SCHEMA", "landed_lines", "landed_lines_stream", "read_table", "topic_stream"]
