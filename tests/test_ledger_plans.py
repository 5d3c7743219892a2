"""What moves between tasks when transactions are counted once and inputs are resolved."""

import re

import pytest
from blockgen import Tx, TxIn, TxOut, block, line, write_lines
from pyspark.sql import functions as F

from satlake.operators import blocks, ledger, tables
from satlake.session import stage


def exchanges(df) -> list[str]:
    """The columns that each exchange of the final plan carries."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "Exchange" in plan
    return [m[1] for m in re.finditer(r"\(\d+\) (?:Exchange|BroadcastExchange)[^\n]*\nInput \[\d+\]: (.*)", text)]


@pytest.mark.parametrize("limit", [ledger.BROADCAST_COPIES, 1])
def test_written_and_moved_ledgers_agree(spark, tmp_folder, monkeypatch, limit):
    monkeypatch.setattr(ledger, "BROADCAST_COPIES", limit)
    own = [Tx([TxIn("00" * 32, 0xFFFFFFFF, bytes([h]))], [TxOut(50, bytes([h]) * 25)]) for h in range(4)]
    lines = [line(h, block(txs, time=1600000000 + h)) for h, txs in [(5, own[:2]), (3, own[1:3]), (3, own[1:3]), (9, own), (4, [own[3], own[3]])]]
    txs = stage(tables.transactions(blocks.decoded_block_file(spark, write_lines(tmp_folder, lines))), "txs")
    rows = lambda df: sorted(map(tuple, df.select("tx_hash", "height", "tx_index", "line_no").collect()))
    assert rows(ledger.ledger_of_written(txs)) == rows(ledger.ledger_transactions(txs))
    assert len(rows(ledger.ledger_of_written(txs))) == 4


def test_unspent_history_is_dropped_before_it_is_shuffled(spark):
    name = lambda c: F.sha2(F.col(c).cast("string"), 256)
    outs = spark.range(0, 100_000, 1, 4).select(name("id").alias("tx_hash"), (F.col("id") % 5).cast("int").alias("output_index"),
                                                F.col("id").alias("output_value"), F.lit("a").alias("output_address"))
    inputs = stage(spark.range(0, 100_000, 100).select(name("id").alias("prev_tx_hash"), (F.col("id") % 5).alias("prev_output_index"),
                                                       F.col("id").alias("spent")), "spends")
    kept = ledger.possibly_spent(outs, inputs)
    assert kept.columns == outs.columns
    assert 1000 <= kept.count() < 5000
    resolved = ledger.resolve_spends(inputs, outs.limit(0), outs)
    assert resolved.where(F.col("input_value") == F.col("spent")).count() == 1000
    # Too many spends for the filter, and none at all.
    assert ledger.possibly_spent(outs, inputs, max_words=2).count() == 100_000
    assert ledger.possibly_spent(outs, inputs.limit(0)).count() == 0
