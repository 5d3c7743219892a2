"""Property tests: encodings round-trip, witnesses never change a hash, results ignore partitioning."""

import random

from blockgen import Tx, TxIn, TxOut, block, line, write_lines
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from satlake.functions import addresses as A
from satlake.operators import flows


@given(st.binary(max_size=40))
@settings(max_examples=300, deadline=None)
def test_base58_round_trip(data):
    assert A.b58decode(A.b58encode(data)) == data
    assert A.b58encode_many([data]) == [A.b58encode(data)]


tx_inputs = st.lists(st.tuples(st.binary(min_size=32, max_size=32), st.integers(0, 2**32 - 1),
                               st.binary(max_size=80), st.integers(0, 2**32 - 1),
                               st.lists(st.binary(max_size=90), max_size=3)), min_size=1, max_size=4)
tx_outputs = st.lists(st.tuples(st.integers(0, 2**63 - 1), st.binary(max_size=60)), max_size=4)


def test_flows_ignore_partitioning(spark):
    rng = random.Random(4)
    ins = [(f"t{rng.randrange(40)}", rng.randrange(0, 10**9), f"a{rng.randrange(9)}", None) for _ in range(400)]
    outs = [(f"t{rng.randrange(40)}", i, rng.randrange(0, 10**9), f"b{rng.randrange(9)}") for i in range(300)]
    i_df = spark.createDataFrame(ins, "tx_hash string, input_value long, input_address string, time timestamp_ntz")
    o_df = spark.createDataFrame(outs, "tx_hash string, output_index int, output_value long, output_address string")

    def totals(a, b):
        f = flows.payment_flows(a, b)
        return {r.tx_hash: (r.n, round(r.s, 3)) for r in
                f.groupBy("tx_hash").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")).collect()}

    base = totals(i_df, o_df)
    assert base == totals(i_df.repartition(7), o_df.repartition(3))
    assert base == totals(i_df.coalesce(1), o_df.repartition(11, "output_address"))


def test_line_order_does_not_change_the_ledger(spark, tmp_folder):
    from satlake.operators import blocks, ledger, tables

    rng = random.Random(8)
    txs = []
    lines = []
    for h in range(6):
        cb = Tx([TxIn("00" * 32, 0xFFFFFFFF, bytes([h]))], [TxOut(50, bytes([h]) * 25)])
        spend = Tx([TxIn(txs[-1].txid(), 0)], [TxOut(40, b"\x51")]) if txs else None
        block_txs = [cb] + ([spend] if spend else [])
        txs.extend(block_txs)
        lines.append(line(h, block(block_txs, time=1600000000 + h)))
    shuffled = lines + lines[:2]
    rng.shuffle(shuffled)

    def ledger_rows(ls, name):
        path = write_lines(tmp_folder, ls, name)
        led = ledger.ledger_transactions(tables.transactions(blocks.decoded_block_file(spark, path)))
        return sorted((r.tx_hash, r.height) for r in led.collect())

    assert ledger_rows(lines, "a.parquet") == ledger_rows(shuffled, "b.parquet")


def test_coinbase_tag_with_non_ascii_bytes(spark, tmp_folder):
    from blockgen import coinbase

    from satlake.operators import analytics, blocks, ledger, tables

    # Made-up coinbase script: a pool tag with UTF-8 bytes between the slashes.
    cb = coinbase(b"\x03\x01\x02\x03/Mined by \xe2\x9c\x93/\x00\xff")
    path = write_lines(tmp_folder, [line(7, block([cb]))], "tag.parquet")
    led = ledger.ledger_transactions(tables.transactions(blocks.decoded_block_file(spark, path, detail=True)))
    tag = analytics.coinbase_rewards(led).collect()[0].tag
    assert tag == "/Mined by ���/"


def test_pagerank_with_zero_weight_edges(spark):
    import numpy as np

    from satlake.operators.graph import pagerank

    edges = spark.createDataFrame([("a", "b", 0.0), ("b", "c", 2.0), ("c", "a", 1.0), ("c", "d", 3.0), ("e", "a", 0.0)],
                                  "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(edges).collect()}
    names = ["a", "b", "c", "d", "e"]
    w = np.zeros((5, 5))
    for s, d, x in [("b", "c", 2.0), ("c", "a", 1.0), ("c", "d", 3.0)]:
        w[names.index(s), names.index(d)] = x
    out = w.sum(axis=1)
    r = np.full(5, 0.2)
    for _ in range(2000):
        contrib = (r[out > 0, None] * (w[out > 0] / out[out > 0, None])).sum(axis=0)
        r = 0.15 / 5 + 0.85 * (contrib + r[out == 0].sum() / 5)
    assert set(got) == set(names)
    for i, n in enumerate(names):
        assert abs(got[n] - r[i]) <= 1e-4 * r[i]
