"""Whole documents go through a Python worker a few at a time."""

import pyarrow as pa

from driftwatch import schemas
from driftwatch.sources import configs
from driftwatch.sources.batches import SLICE_BYTES, TEXT_ROWS, small_slices


def test_slices_keep_all_rows_in_order_and_are_small():
    bodies = ["x" * 1000] * 9_999 + [None]
    batch = pa.record_batch({"doc_id": pa.array(range(10_000)), "body": pa.array(bodies)})
    slices = list(small_slices([batch, batch.slice(0, 0), batch.slice(7, 1)]))
    assert max(part.nbytes for part in slices) <= 1.1 * SLICE_BYTES
    assert [i for part in slices for i in part["doc_id"].to_pylist()] == [*range(10_000), 7]


def test_a_document_larger_than_a_slice_is_one_row():
    batch = pa.record_batch({"body": pa.array(["x" * (2 * SLICE_BYTES)] * 2)})
    assert [part.num_rows for part in small_slices([batch])] == [1, 1]


def test_uploads_are_parsed_a_few_at_a_time():
    """Made-up uploads: what one step parses stays small, however many rows a batch has."""
    body = "[vars]\n" + "".join(f'name_{i} = "{"v" * 80}"\n' for i in range(20))
    batch = pa.record_batch({"doc_id": pa.array(range(5_000)), "body": pa.array([body] * 5_000)})
    parsed = list(configs._decode_batches(iter([batch])))
    assert sum(part.num_rows for part in parsed) == 5_000
    assert max(part.num_rows for part in parsed) < 1_000


def test_parsing_uploads_takes_small_batches_from_spark(spark):
    session = spark.newSession()
    configs.parse_uploads(session.createDataFrame([], schemas.CONFIG_DOCS))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.num_rows])})

    rows = session.range(0, 3 * TEXT_ROWS, 1, 1).mapInArrow(sizes, "size long").collect()
    assert [row["size"] for row in rows] == [TEXT_ROWS] * 3
