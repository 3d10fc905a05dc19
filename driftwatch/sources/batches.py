"""Work through Arrow batches of whole documents a few at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from driftwatch.session import ship_with_tasks

ship_with_tasks(__name__)

#: Rows that go to a Python worker at once. Batches count rows, not bytes, so with long
#: texts Spark's default of 10,000 takes hundreds of MB on either side.
TEXT_ROWS = 1000

#: Parsed, a document takes many times its bytes.
SLICE_BYTES = 1 << 20


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``TEXT_ROWS``, unless it is lower already."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXT_ROWS:
        spark.conf.set(name, TEXT_ROWS)


def small_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``SLICE_BYTES``, at least one row each.

    A batch holds up to thousands of rows, the more the larger the input, so a worker that
    turns one into Python objects at once needs memory for all of them.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
