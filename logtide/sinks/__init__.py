"""Writers for job results: tables, text, a search index, a wide-column store,
relational tables, sequence files and daily archives."""

from logtide.sinks.archive import append_archive
from logtide.sinks.cells import read_current_cells, upsert_cells
from logtide.sinks.index import read_index, upsert_documents
from logtide.sinks.jdbc import append_rows
from logtide.sinks.sequence import read_sequence_file, round_trip_differences, write_sequence_file
from logtide.sinks.tables import write_table, write_text_lines

__all__ = [
    "append_archive",
    "append_rows", "read_current_cells", "read_index", "read_sequence_file", "round_trip_differences", "upsert_cells", "upsert_documents",
    "write_sequence_file", "write_table", "write_text_lines",
]
