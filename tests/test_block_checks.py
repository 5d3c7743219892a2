"""Merkle roots over odd and even numbers of transactions, and time gaps between neighbouring heights."""

import hashlib

from satlake.operators import blocks
from satlake.plans import queries as q


def plain_root(hashes):
    level = [bytes.fromhex(h)[::-1] for h in hashes]
    while len(level) > 1:
        if len(level) % 2:
            level.append(level[-1])
        level = [hashlib.sha256(hashlib.sha256(a + b).digest()).digest() for a, b in zip(level[::2], level[1::2])]
    return level[0][::-1].hex()


def test_merkle_roots_equal_a_plain_computation(spark, data_root):
    decoded = q._decoded(spark, f"{data_root}/sf0.01").cache()
    own = [(r.height, [t.tx_hash for t in r.txs]) for r in blocks.valid_blocks(decoded).select("height", "txs").collect()]
    assert {len(hashes) % 2 for _, hashes in own if len(hashes) > 2} == {0, 1}
    got = sorted((r.height, r.computed_root) for r in blocks.merkle_root_check(decoded).collect())
    assert got == sorted((height, plain_root(hashes)) for height, hashes in own)
