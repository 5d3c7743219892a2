"""More named queries against brute-force computations on the dirty tables."""

import math
from collections import defaultdict

import numpy as np
import pytest
from ledger_model import Model, b58check, script_type
from test_ledger_queries import bag, spark_bag

from satlake.operators import blocks, tables
from satlake.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def model(spark, folder):
    rows = tables.transactions(blocks.decoded_block_file(spark, q.block_file(folder), detail=True)).collect()
    return Model(rows, folder)


def _day(ts):
    return ts.date()


def test_coinbase_rewards(spark, folder, model):
    from ledger_model import scan_label

    exp = []
    for t in model.ledger:
        if t.tx_index != 0:
            continue
        script = bytes(t.inputs[0].script_sig)
        a, b = script.find(b"/"), script.rfind(b"/")
        tag = script[a:b + 1].decode("ascii", errors="replace") if a >= 0 and b > a else None
        paid = [o for o in t.outputs if o.value > 0]
        exp.append((t.height, t.block_time, sum(o.value for o in t.outputs),
                    scan_label(bytes(paid[0].script)) if paid else None, tag))
    got = spark_bag(q.coinbase_rewards(spark, folder), ["height", "block_time", "reward", "payout_address", "tag"])
    assert got == bag(exp)


def _pairs(model):
    pairs = {}
    for p, e, v, tx, _, t in model.ledger_flows():
        if p is None or e is None:
            continue
        a = pairs.setdefault((p, e), [0.0, 0, set(), t, t])
        a[0] += v
        a[1] += 1
        a[2].add(tx)
        a[3], a[4] = min(a[3], t), max(a[4], t)
    return pairs


def test_hash160_and_block_checks(spark, folder, model):
    hashes = set()
    for t in model.all_txs:
        for o in t.outputs:
            s = bytes(o.script)
            k = script_type(s)
            if k == "p2pkh":
                hashes.add(s[3:23])
            elif k in ("p2sh", "p2wpkh"):
                hashes.add(s[2:22])
    got = spark_bag(q.hash160_to_addresses(spark, folder), ["hash160", "address_v0", "address_v5"])
    assert got == bag((h.hex(), b58check(0, h), b58check(5, h)) for h in hashes)
    dup = spark_bag(q.duplicate_block_lines(spark, folder), ["height", "copies", "variants", "identical"])
    lines = defaultdict(set)
    for t in model.all_txs:
        lines[t.height].add((t.line_no, t.block_hash))
    exp = [(h, len(v), len({b for _, b in v}), len({b for _, b in v}) == 1) for h, v in lines.items() if len(v) >= 2]
    assert dup == bag(exp)


def test_headers_from_raw_bytes_and_flat_tables(spark, folder, model):
    import hashlib
    import struct

    import pyarrow.parquet as pq

    lines = pq.read_table(q.block_file(folder)).column("line").to_pylist()
    bad = {r.line_no for r in q.block_line_quarantine(spark, folder).collect()}
    exp = []
    for no, text in enumerate(lines, start=1):
        if not text.strip() or no in bad:
            continue
        height, hexpart = text.split(" ", 1)
        raw = bytes.fromhex(hexpart)
        version, = struct.unpack_from("<I", raw, 0)
        t, bits, nonce = struct.unpack_from("<III", raw, 68)
        digest = hashlib.sha256(hashlib.sha256(raw[:80]).digest()).digest()[::-1].hex()
        exp.append((int(height), digest, version, raw[4:36][::-1].hex(), raw[36:68][::-1].hex(), t, bits, nonce))
    got = spark_bag(q.block_headers(spark, folder),
                    ["height", "block_hash", "version", "prev_hash", "merkle_root", "time_seconds", "bits", "nonce"])
    assert got == bag(exp)

    got = spark_bag(q.input_scripts(spark, folder), ["tx_hash", "input_index", "script_length", "script_sig", "sequence"])
    assert got == bag((t.tx_hash, i, len(x.script_sig), bytes(x.script_sig), x.sequence)
                      for t in model.all_txs for i, x in enumerate(t.inputs))
    got = spark_bag(q.witness_items(spark, folder), ["tx_hash", "input_index", "item_index", "item_length", "item"])
    assert got == bag((t.tx_hash, i, j, len(w), bytes(w)) for t in model.all_txs if t.is_segwit
                      for i, x in enumerate(t.inputs) for j, w in enumerate(x.witness))
    got = spark_bag(q.transaction_sizes(spark, folder), ["tx_hash", "total_size", "stripped_size", "weight", "vsize"])
    assert got == bag((t.tx_hash, t.total_size, t.stripped_size, 3 * t.stripped_size + t.total_size,
                       math.ceil((3 * t.stripped_size + t.total_size) / 4)) for t in model.ledger)
