"""Tests for the helpers that ship code to executors and rebatch rows into bounded blocks."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import workers


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 5), st.integers(1, 8))
def test_rebatch_preserves_rows_and_never_splits_key_groups(
    keys, batch_rows, block_rows
):
    table = pa.table({"key": pa.array(keys, pa.int64())})
    blocks = workers.rebatch(table.to_batches(batch_rows), block_rows, ["key"])
    actual = [block["key"].to_pylist() for block in blocks]
    assert [key for block in actual for key in block] == keys
    assert all(block[-1] < next_block[0] for block, next_block in pairwise(actual))


def test_library_can_be_shipped_again_after_reload(spark):
    workers.prepare_workers(spark)
    workers._ship_library.cache_clear()
    assert (
        workers.map_batches(spark.range(3), lambda batches: batches, "id long").count()
        == 3
    )
