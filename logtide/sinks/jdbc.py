"""Appending rows to a relational table through JDBC.

Spark's JDBC writer inserts with prepared statements, so every value is
bound as a parameter and never spliced into SQL text: quotes, backslashes,
newlines and non-ASCII text are stored as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
                column: str = "name", batch_size: int = 1000, driver: str | None = None,
                column_type: str | None = None) -> None:
    """Append the single column ``column`` of ``df`` to ``table`` (created if missing)."""
    props = {"batchsize": str(batch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    if column_type:
        props["createTableColumnTypes"] = f"{column} {column_type}"
    df.select(column).write.jdbc(url, table, mode="append", properties=props)
