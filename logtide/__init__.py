"""logtide: log and event-stream analytics on Spark DataFrames and Structured Streaming.

Reads message-topic records, landed ``key,millis`` text lines, search-index
documents, wide-column cells and consumer offset commits; parses, validates,
windows and audits them; and writes the results to document, cell, relational
and file targets.  Batch jobs and streaming jobs share the same column
expressions (``logtide.functions``) and operators (``logtide.operators``).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
