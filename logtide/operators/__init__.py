"""DataFrame -> DataFrame operators built from Spark built-ins."""

from logtide.operators.lateness import is_late, window_end, with_watermark_before
from logtide.operators.ordered import ordered_prefix
from logtide.operators.records import distinct_records, records_with_replays
from logtide.operators.windows import (
    exclude_keys,
    route_outputs,
    tag_sizes,
    window_concat,
    window_sums,
    window_totals_with_side_output,
)

__all__ = [
    "distinct_records", "exclude_keys", "is_late", "ordered_prefix", "records_with_replays", "route_outputs",
    "tag_sizes", "window_concat", "window_end", "window_sums", "window_totals_with_side_output",
    "with_watermark_before",
]
