"""Streams and incremental merges end equal to the batch queries, whatever the arrival order."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from satlake.streaming import flow_stream


def _split_lines(data_dir, folder, pieces, reverse):
    """Write the block file's lines into ``pieces`` Parquet files, optionally last lines first."""
    lines = pq.read_table(f"{data_dir}/block_lines.parquet").column("line").to_pylist()
    if reverse:
        lines = lines[::-1]
    size = -(-len(lines) // pieces)
    paths = []
    for i in range(pieces):
        chunk = lines[i * size:(i + 1) * size]
        if chunk:
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            pq.write_table(pa.table({"line": pa.array(chunk, pa.string())}), path)
            paths.append(path)
    return paths


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def source(tmp_path):
    staged = tmp_path / "staged"
    src = tmp_path / "source"
    staged.mkdir()
    src.mkdir()
    return staged, src


def _deliver(paths, src, upto):
    for p in paths[:upto]:
        target = os.path.join(src, os.path.basename(p))
        if not os.path.exists(target):
            with open(p, "rb") as fin, open(target, "wb") as fout:
                fout.write(fin.read())


def test_flows_of_a_spend_that_comes_first_and_of_a_lower_copy(spark, tmp_path):
    from blockgen import Tx, TxIn, TxOut, block, coinbase, line

    # Made-up blocks: a spend, then what it spends and a lower copy of it, then nothing new.
    made = Tx([TxIn("cd" * 32, 0)], [TxOut(60, b"\x51"), TxOut(40, b"\x52")])
    spend = Tx([TxIn(made.txid(), 0), TxIn(made.txid(), 1), TxIn("ee" * 32, 3)], [TxOut(70, b"\x53"), TxOut(0, b"\x6a")])
    batches = [[line(20, block([coinbase(b"\x14"), spend], time=1_600_010_800)), "20 zz"],
               [line(5, block([coinbase(b"\x05"), made], time=1_600_000_000)), line(6, block([coinbase(b"\x06"), spend], time=1_600_000_600))],
               [line(20, block([coinbase(b"\x14"), spend], time=1_600_010_800))]]
    prior = spark.createDataFrame([("ee" * 32, 3, 100, "old"), ("ee" * 32, 3, 100, "old"), (made.txid(), 0, 60, "exported")],
                                  "tx_hash string, output_index int, output_value long, output_address string")
    (tmp_path / "src").mkdir()
    seen = []
    for k, lines in enumerate(batches):
        pq.write_table(pa.table({"line": lines}), str(tmp_path / "src" / f"part-{k}.parquet"))
        rows = flow_stream.stream_payment_flows(spark, str(tmp_path / "src"), prior, str(tmp_path / "work"), state_partitions=2).collect()
        seen.append(sorted((r.height, round(r.value, 3), r.payer_address == "exported", r.payer_address == "old") for r in rows))
    assert seen[0] == [(20, 26.25, True, False), (20, 43.75, False, True)]
    assert seen[1] == seen[2] == [(6, 14.0, False, False), (6, 21.0, False, False), (6, 35.0, False, True)]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "work" / "quarantine")).collect()] == ["bad_hex"]


def test_flows_made_again_are_those_that_a_late_output_changes(spark, tmp_path):
    from blockgen import Tx, TxIn, TxOut, block, coinbase, line

    # Made-up blocks: a spend arrives before what it spends.
    made = Tx([TxIn("cd" * 32, 0)], [TxOut(60, b"\x51")])
    spend = Tx([TxIn(made.txid(), 0)], [TxOut(50, b"\x53")])
    prior = spark.createDataFrame([], "tx_hash string, output_index int, output_value long, output_address string")
    (tmp_path / "src").mkdir()
    for k, tx in enumerate([spend, made]):
        pq.write_table(pa.table({"line": [line(k, block([coinbase(bytes([k])), tx]))]}), str(tmp_path / "src" / f"part-{k}.parquet"))
        flows = flow_stream.stream_payment_flows(spark, str(tmp_path / "src"), prior, str(tmp_path / "work"))
    assert [r.tx_hash for r in spark.read.parquet(str(tmp_path / "work" / "recomputed")).collect()] == [spend.txid()]
    assert [(r.tx_hash, r.value) for r in flows.collect()] == [(spend.txid(), 50.0)]
