import pytest

from dailyflash.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, bytes string"


@pytest.mark.parametrize("limit", [40, 700, 10 ** 6])
def test_shards_hold_their_limit_and_cover_every_row_once(spark, limit):
    # One key holds a third of all rows, and one row is larger than the limit.
    rows = [(i if i % 3 else 7, "x" * (i % 19), None) for i in range(600)] + [(None, "y", None), (5, None, None), (9001, "z" * 900, None)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), limit).collect()
    assert sorted((r.doc_id or 0, r.bytes) for r in got) == sorted((i or 0, len(t or "")) for i, t, _ in rows)
    held = {}
    for r in got:
        held.setdefault(r.shard, []).append(r)
        assert len(r.shard) == r.depth and int(r.shard or "0", 2) == r.prefix
    for shard, own in held.items():
        size = sum(r.bytes for r in own)
        assert (size, len(own)) == (own[0].shard_bytes, own[0].shard_documents)
        assert size <= limit or len(own) == 1
        # The parent was over the limit, so nothing was split without need.
        if shard:
            assert sum(r.bytes for r in got if r.shard.startswith(shard[:-1])) > limit
    assert not any(a != b and a.startswith(b) for a in held for b in held)


def test_no_rows(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
