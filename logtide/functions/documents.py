"""Search-index document bodies: wrapping a line and recovering it again.

A document stores one log line as ``{"data": "<line>"}``.  The line is never
parsed as JSON, so a JSON log line becomes an escaped string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_document(line: Column | str, field: str = "data") -> Column:
    """The JSON text of a one-member object holding the line as a string."""
    return F.to_json(F.struct(_col(line).alias(field)))


def _data_variant(source: Column | str) -> Column:
    source = _col(source)
    member = F.try_variant_get(F.try_parse_json(source), "$.data", "variant")
    # The variant parser rejects objects that repeat a name; reading one member alone does not.
    alone = F.from_json(source, "data variant")["data"]
    return F.coalesce(member, F.when(F.json_object_keys(source).isNotNull(), alone))


def document_data(source: Column | str) -> Column:
    """The top-level member ``data`` when it is a JSON string (escapes resolved), else null."""
    member = _data_variant(source)
    return F.when(F.schema_of_variant(member) == "STRING", F.variant_get(member, "$", "string"))


def document_shape(source: Column | str) -> Column:
    """Classify a stored document body.

    wrapped: an object whose only member is ``data``, a string;
    extra_members: ``data`` is a string and other members exist;
    null_data: ``data`` is JSON null; missing_data: no member ``data``
    (also for bodies that are not a JSON object); not_string: ``data`` holds
    another JSON type.
    """
    src = _col(source)
    member = _data_variant(src)
    kind = F.schema_of_variant(member)
    members = F.size(F.array_distinct(F.json_object_keys(src)))
    return (
        F.when(member.isNull(), F.lit("missing_data"))
        .when(kind == "VOID", F.lit("null_data"))
        .when((kind == "STRING") & (members == 1), F.lit("wrapped"))
        .when(kind == "STRING", F.lit("extra_members"))
        .otherwise(F.lit("not_string"))
    )
