"""Write documents to a search engine in bulk requests.

Requests are limited by number of documents and by bytes.  A request that fails as a whole is
sent again, waiting twice as long each time.  A document that the engine refuses does not keep
others from being stored; it comes back with the engine's reason.  Documents carry their ids,
so sending one again replaces it.

``connect`` gives each task its own connection: any object with ``send(documents)``, which takes
a list of (index_name, doc_type, doc_id, data) and returns a reason, or None, for each.  It raises
``ConnectionError`` when the request as a whole failed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

COLUMNS = ("index_name", "doc_type", "doc_id", "data")
RESULT = "index_name string, doc_type string, doc_id string, data string, status string, reason string"
MAX_DOCUMENTS = 1000
MAX_BYTES = 5 << 20


class RehearsalEngine:
    """Stands in for an engine to rehearse a load: the first attempt of each request fails, long documents are refused.

    Nothing is stored.
    """

    def __init__(self, longest_data: int) -> None:
        self.longest_data, self.failed = longest_data, None

    def send(self, documents: list[tuple]) -> list[str | None]:
        ids = [d[2] for d in documents]
        if self.failed != ids:
            self.failed = ids
            raise ConnectionError("first attempt")
        return ["too_large" if len((d[3] or "").encode()) > self.longest_data else None for d in documents]


def requests(documents: Iterable[tuple], max_documents: int, max_bytes: int) -> Iterator[list[tuple]]:
    """Consecutive documents in requests that stay within both limits; a longer document goes alone."""
    request, held = [], 0
    for document in documents:
        size = sum(len((part or "").encode()) for part in document)
        if request and (len(request) == max_documents or held + size > max_bytes):
            yield request
            request, held = [], 0
        request.append(document)
        held += size
    if request:
        yield request


def _send(connection, request: list[tuple], attempts: int, wait_s: float) -> list[str | None]:
    for attempt in range(attempts):
        try:
            return connection.send(request)
        except ConnectionError:
            if attempt == attempts - 1:
                raise
            time.sleep(wait_s * 2 ** attempt)
    raise ValueError("at least one attempt is needed")


def send_documents(documents: DataFrame, connect: Callable, *, max_documents: int = MAX_DOCUMENTS, max_bytes: int = MAX_BYTES,
                   attempts: int = 8, wait_s: float = 0.5) -> DataFrame:
    """Send documents and return each with ``status`` (``stored`` or ``refused``) and the ``reason`` of a refusal.

    Documents are sent whenever the result is computed, so store it before using it twice.  A request that
    fails at its last attempt fails the task, which Spark repeats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = connect()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for request in requests(rows, max_documents, max_bytes):
            reasons = _send(connection, request, attempts, wait_s)
            columns = [*zip(*request, strict=True), ["refused" if r else "stored" for r in reasons], reasons]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=[*COLUMNS, "status", "reason"])

    return documents.select(*COLUMNS).mapInArrow(run, RESULT)
