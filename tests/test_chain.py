"""Main chain, transaction status and refetch ranges against plain versions."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from satlake.operators import blocks, chain
from satlake.plans import queries as q
from satlake.streaming import chain_stream


def plain_main_blocks(found: dict) -> set:
    """``found`` maps a block hash to (parent hash, height)."""
    tips = {}
    for block, (_, height) in found.items():
        root = block
        while found[root][0] in found:
            root = found[root][0]
        tips[root] = min(tips.get(root, (-height, block)), (-height, block))
    main = set()
    for _, block in tips.values():
        while block in found:
            main.add(block)
            block = found[block][0]
    return main


def plain_status(decoded: list) -> dict:
    found = {}
    for b in decoded:
        if b.error is None:
            height = min(b.height, found[b.block_hash][1]) if b.block_hash in found else b.height
            found[b.block_hash] = (b.prev_hash, height)
    main = plain_main_blocks(found)
    holders, values = defaultdict(set), {}
    for b in decoded:
        for t in (b.txs or []) if b.error is None else []:
            holders[t.tx_hash].add(b.block_hash)
            values[t.tx_hash] = sum(o.value for o in t.outputs)
    status = {}
    for tx, held in holders.items():
        _, height, block = min((h not in main, found[h][1], h) for h in held)
        status[tx] = (block in main, height, block, len(held - main), values[tx])
    return status


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    return plain_status(blocks.decoded_block_file(spark, q.tip_file(odd_dir), detail=False).collect())


def test_stream_withdraws_stale_blocks(spark, odd_dir, expected, tmp_folder):
    lines = pq.read_table(q.tip_file(odd_dir), columns=["line"])
    source, work = f"{tmp_folder}/lines", f"{tmp_folder}/work"
    os.makedirs(source)
    third = -(-len(lines) // 3)
    # Later blocks first; the stream stops after one file and goes on with the others.
    for part in (2, 0, 1):
        pq.write_table(lines.slice(part * third, third), f"{source}/{part}.parquet")
        if part != 0:
            result = chain_stream.stream_main_chain(spark, source, work)
    rows = result.collect()
    assert {r.tx_hash: (r.height, r.block_hash, r.tx_value) for r in rows} == {
        tx: (v[1], v[2], v[4]) for tx, v in expected.items() if v[0]}
    assert len(rows) == sum(v[0] for v in expected.values())


def test_ties_forks_and_several_trees(spark):
    found = {f"a{i:02d}": (f"a{i - 1:02d}", i) for i in range(21)}
    found |= {"b19": ("a18", 19), "b20": ("b19", 20)}  # as high as a20, which sorts first
    found |= {"c50": ("lost", 50), "c51": ("c50", 51), "d51": ("c50", 51), "d52": ("d51", 52)}
    found |= {"e70": ("gone", 70)}
    rows = [(h, p, n) for h, (p, n) in found.items()]
    df = spark.createDataFrame(rows, "block_hash string, prev_hash string, height long")
    got = {r.block_hash for r in chain.with_main_flag(df).where("is_main").collect()}
    assert got == plain_main_blocks(found)
    assert chain.with_main_flag(df.limit(0)).count() == 0


@pytest.mark.parametrize("valid, broken", [
    ([10, 11, 15, 9000, 9000], [3, 4, 5, 7, 10, 12, 9001, 9002, 20000, None, -4]),
    ([], [5, 6, 8]), ([4], []), ([4, 5], [6]), ([], []), ([7], [6, 8]),
])
def test_refetch_ranges(spark, valid, broken):
    rows = [(h, None) for h in valid] + [(h, "truncated") for h in broken]
    got = chain.refetch_ranges(spark.createDataFrame(rows, "height long, error string")).collect()
    wanted = {h for h in broken if h is not None and h >= 0}
    wanted |= set(range(min(valid), max(valid))) if valid else set()
    wanted -= set(valid)
    starts = sorted(h for h in wanted if h - 1 not in wanted)
    expected = [(s, next(n for n in range(1, 10**6) if s + n not in wanted)) for s in starts]
    assert sorted((r.start, r.num) for r in got) == expected
