"""Packages, peel chains, unspent ages, block checks and void payments against plain versions."""

import hashlib
import statistics
import struct
from collections import defaultdict

import pytest
from blockgen import  block, line
from ledger_model import Model, scan_label
from satlake.operators import blocks, spends, tables
from satlake.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def model(spark, folder):
    return Model(tables.transactions(blocks.decoded_block_file(spark, q.block_file(folder), detail=False)).collect(), folder)


def plain_packages(txs, fees):
    """``txs``: hash to (height, parents); ``fees``: hash to (fee, vsize)."""
    members = {}
    for tx, (height, _) in txs.items():
        todo, found = [tx], {tx}
        while todo:
            new = {p for p in txs[todo.pop()][1] if p in txs and txs[p][0] == height} - found
            found |= new
            todo += new
        members[tx] = found
    rows = {tx: (len(m), sum(fees[x][0] for x in m), sum(fees[x][1] for x in m)) for tx, m in members.items() if m <= fees.keys()}
    best = defaultdict(lambda: -1e99)
    for tx, (_, fee, size) in rows.items():
        for m in members[tx]:
            best[m] = max(best[m], fee / size)
    return {tx: (txs[tx][0], *r, pytest.approx(r[1] / r[2]), pytest.approx(best[tx])) for tx, r in rows.items()}


def test_a_long_package_with_two_ways_to_an_ancestor(spark):
    parents = {f"t{k:02d}": {f"t{k - 1:02d}", f"t{k - 3:02d}"} if k > 2 else set() for k in range(20)} | {"x": {"t05", "gone"}, "y": {"t06"}}
    txs = {tx: (8 if tx == "y" else 7, p) for tx, p in parents.items()}
    fees = {tx: (100 * len(tx) + k * k, 50 + k) for k, tx in enumerate(txs) if tx != "x"}
    ledger = spark.createDataFrame([(tx, h, [1]) for tx, (h, _) in txs.items()], "tx_hash string, height long, outputs array<int>")
    inputs = spark.createDataFrame([(tx, h, p, 0) for tx, (h, ps) in txs.items() for p in ps] + [("t01", 7, "t19", 1)],
                                   "tx_hash string, height long, prev_tx_hash string, prev_output_index long")
    rates = spark.createDataFrame([(tx, txs[tx][0], *f) for tx, f in fees.items()], "tx_hash string, height long, fee long, vsize int")
    got = spends.package_fee_rates(spends.package_members(ledger, inputs), rates).collect()
    assert {r.tx_hash: tuple(r)[1:] for r in got} == plain_packages(txs, fees)


def plain_peel_chains(ledger):
    peels = {}
    for t in ledger:
        paid = sorted((-o.value, k) for k, o in enumerate(t.outputs) if o.value > 0)
        if len(t.inputs) == 1 and len(paid) == 2 and t.inputs[0].prev_tx_hash != "0" * 64:
            peels[t.tx_hash] = (t, paid[0][1], -paid[1][0])
    after = {}
    for tx in sorted(peels, reverse=True):
        i = peels[tx][0].inputs[0]
        if i.prev_tx_hash in peels and peels[i.prev_tx_hash][1] == i.prev_output_index:
            after[i.prev_tx_hash] = tx
    rows = set()
    for tx in peels.keys() - set(after.values()):
        way = [tx]
        while way[-1] in after:
            way.append(after[way[-1]])
        if len(way) > 1:
            last, rest, _ = peels[way[-1]]
            rows.add((tx, way[-1], len(way), sum(peels[x][2] for x in way), last.outputs[rest].value,
                      scan_label(bytes(last.outputs[rest].script)), peels[tx][0].block_time, last.block_time))
    return rows
