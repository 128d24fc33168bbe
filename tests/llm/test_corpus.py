"""Tests for the helpers that limit sample and Arrow batch sizes."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelake.llm.corpus import ARROW_BATCH_BYTES, bottom_k_sample, map_batches
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("among", [0, 30, 50_000])
def test_bottom_k_sample_matches_full_sort(spark, among):
    df = spark.range(among)
    sort_key = F.xxhash64("id")
    assert_same_rows(
        bottom_k_sample(df, sort_key, 50, among), df.orderBy(sort_key).limit(50)
    )


@pytest.mark.parametrize("own_limit", [None, 1 << 20])
def test_map_batches_limits_batch_size_and_respects_session_override(spark, own_limit):
    def get_batch_sizes(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    session, text_bytes = spark.newSession(), 1 << 17
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    texts_df = session.range(100, numPartitions=1).select(
        F.repeat(F.lit("a"), text_bytes)
    )
    batch_sizes = [
        batch.rows
        for batch in map_batches(texts_df, get_batch_sizes, "rows long").collect()
    ]
    assert sum(batch_sizes) == 100
    assert max(batch_sizes) == (own_limit or ARROW_BATCH_BYTES) // text_bytes
