"""Byte shards: contiguous, gapless and nearly equal."""

import zlib

from gamepulse.llm.sharding import shard_by_bytes
from tests.llm.samples import ODD_TEXTS, documents, near_copies


def test_shards_are_contiguous_and_balanced(spark):
    docs = documents(spark, near_copies() + ODD_TEXTS)
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    rows = sorted(shard_by_bytes(docs, 7).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == sorted(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.id]) + 16, zlib.crc32(texts[r.id])) for r in rows)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    share, largest = sum(r.size for r in rows) / 7, max(r.size for r in rows)
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - share) <= largest


def test_repeated_ids_missing_ids_and_empty_table(spark):
    rows = [(None, "a"), (3, "b"), (3, "b"), (3, None)]
    found = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert len(found) == 4 and len({(r.shard, r.slot) for r in found}) == 4
    assert shard_by_bytes(documents(spark, []), 5).count() == 0
