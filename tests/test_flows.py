"""Payer-to-payee flows on a hand-worked ledger, and the flows' invariants."""

import random

from blockgen import Tx, TxIn, TxOut, block, line, p2pkh, write_lines
from pyspark.sql import functions as F

from satlake.functions.addresses import b58encode
from satlake.operators import blocks, flows, ledger, tables


def _addr(h: bytes) -> str:
    import hashlib

    body = b"\x00" + h
    return b58encode(body + hashlib.sha256(hashlib.sha256(body).digest()).digest()[:4])


KEYS = {name: bytes([i + 1]) * 20 for i, name in enumerate("ABCDEFZWN")}
ADDR = {name: _addr(h) for name, h in KEYS.items()}


def _ledger_blocks():
    t0 = Tx([TxIn("00" * 32, 0xFFFFFFFF, b"\x01")],
            [TxOut(60, p2pkh(KEYS["A"])), TxOut(40, p2pkh(KEYS["B"])), TxOut(0, p2pkh(KEYS["Z"])),
             TxOut(5000000000, p2pkh(KEYS["W"]))])
    t1 = Tx([TxIn(t0.txid(), 0), TxIn(t0.txid(), 1)],
            [TxOut(70, p2pkh(KEYS["C"])), TxOut(20, p2pkh(KEYS["A"])), TxOut(0, p2pkh(KEYS["N"]))])
    t2 = Tx([TxIn(t1.txid(), 0), TxIn("ee" * 32, 0)], [TxOut(100, p2pkh(KEYS["D"]))])
    t3 = Tx([TxIn(t0.txid(), 2), TxIn("ef" * 32, 0)], [TxOut(5, p2pkh(KEYS["E"]))])
    t4 = Tx([TxIn(t0.txid(), 3)], [TxOut(5000000000, p2pkh(KEYS["F"]))])
    return [line(1, block([t0, t1, t2, t3, t4]))], [t0, t1, t2, t3, t4]


def test_hand_worked_ledger(spark, tmp_folder):
    lines, txs = _ledger_blocks()
    dec = blocks.decoded_block_file(spark, write_lines(tmp_folder, lines))
    t = tables.transactions(dec)
    outs = tables.outputs(t)
    refs = tables.input_refs(t)
    assert (refs.count(), outs.count()) == (8, 10)
    resolved = ledger.resolve_inputs(refs, outs)
    assert resolved.count() == 5
    got = sorted((r.payer_address, r.payee_address, r.value, r.tx_hash)
                 for r in flows.payment_flows(resolved, outs).collect())
    a = ADDR
    expected = sorted([
        (a["A"], a["C"], 42.0, txs[1].txid()), (a["A"], a["A"], 12.0, txs[1].txid()),
        (a["B"], a["C"], 28.0, txs[1].txid()), (a["B"], a["A"], 8.0, txs[1].txid()),
        (a["C"], a["D"], 100.0, txs[2].txid()),
        (a["W"], a["F"], 5000000000.0, txs[4].txid()),
    ])
    assert got == expected


def test_flows_share_each_positive_output_total(spark):
    rng = random.Random(3)
    ins, outs = [], []
    for t in range(60):
        tx = f"t{t}"
        for i in range(rng.randrange(0, 5)):
            ins.append((tx, rng.choice([0, 1, 10**8, 5 * 10**9]), f"p{rng.randrange(6)}", None))
        for o in range(rng.randrange(0, 5)):
            outs.append((tx, o, rng.choice([0, 7, 10**8, 5 * 10**9]), f"q{rng.randrange(6)}"))
    i_df = spark.createDataFrame(ins, "tx_hash string, input_value long, input_address string, time timestamp_ntz")
    o_df = spark.createDataFrame(outs, "tx_hash string, output_index int, output_value long, output_address string")
    f = flows.payment_flows(i_df, o_df)
    got = {r.tx_hash: r.s for r in f.groupBy("tx_hash").agg(F.sum("value").alias("s")).collect()}
    exp = {}
    for t in {x[0] for x in ins}:
        total_in = sum(v for tx, v, _, _ in ins if tx == t)
        pos = sum(v for tx, _, v, _ in outs if tx == t and v > 0)
        n_in = sum(1 for x in ins if x[0] == t)
        if total_in != 0 and pos > 0 and n_in:
            exp[t] = pos
    assert set(got) == set(exp)
    for t, s in exp.items():
        assert abs(got[t] - s) <= 1e-6 * s
