import random

import pytest
from pyspark.sql import functions as F

from quadrille.llm.blocks import Blocks
from tests.llm.support import documents, random_text
from tests.support.results import assert_same_rows


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_duplicate_rows_respect_block_size_limit_and_round_trip(
    spark, set_limits, broadcast_bytes
):
    set_limits(block_bytes=8000, broadcast_bytes=broadcast_bytes)
    rng = random.Random(19)
    rows = [(doc_id, random_text(rng, 20)) for doc_id in range(300)]
    rows += (
        [rows[0]] * 300
        + [rows[1]]
        + [(None, rows[2][1])] * 300
        + [(None, None)] * 10_000
    )
    docs = documents(spark, rows)
    blocks = Blocks.of_texts(docs)
    block_stats = (
        blocks.rows.groupBy("block")
        .agg(F.count("*"), F.sum(F.octet_length("text")))
        .collect()
    )
    assert all(count < 100 and size <= 8000 for _, count, size in block_stats)
    assert_same_rows(blocks.unpile(blocks.rows.drop("block")), docs)
