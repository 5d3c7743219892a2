"""Payer-to-payee flows as blocks arrive.

Each batch of blocks is merged into the keyed tables of
:class:`satlake.streaming.ledger_stream.LedgerState`.  Flows are then made for
the transactions that the batch brings or changes: new ones, lower copies of
known ones, and those that spend an output which arrives only now.  They are
appended to the table ``flows``.  A second table lists the transactions that had
flows before, few as a rule, so that their earlier flows no longer count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satlake.functions.times import seconds_to_timestamp
from satlake.operators import flows, ledger
from satlake.session import stage
from satlake.streaming.ledger_stream import LedgerState, run_stream
from satlake.streaming.state import BatchTable

FLOW_COLUMNS = "payer_address string, payee_address string, value double, tx_hash string, height long, time_seconds long"
_OUTPOINT = ["prev_tx_hash", "prev_output_index"]


def _late_spenders(state: LedgerState, batch_id: int) -> DataFrame:
    """Transactions of earlier batches that spend an output which this batch brings."""
    brought = stage(state.outputs.read(batch_id + 1).where(F.col("batch") == batch_id).select(
        F.col("tx_hash").alias("prev_tx_hash"), F.col("output_index").cast("long").alias("prev_output_index")), "new-outputs")
    return state.inputs.read(batch_id).join(brought, _OUTPOINT, "left_semi").select("tx_hash")


def _changed_flows(state: LedgerState, changed: DataFrame, prior_outputs: DataFrame, batch_id: int) -> DataFrame:
    """Flows of the transactions ``changed``, from all that has arrived up to this batch."""
    led = stage(state.ledger_view(batch_id + 1, only=changed).select("tx_hash", "height", F.col("time_seconds").alias("time")),
                "changed-transactions")
    ins = stage(state.inputs_view(batch_id + 1, only=led).where(~ledger.is_coinbase_input()).drop("batch").join(led, "tx_hash"),
                "changed-inputs")
    resolved = ledger.resolve_spends(ins, state.outputs.read(batch_id + 1), prior_outputs)
    return flows.payment_flows(resolved, state.outputs_view(batch_id + 1, only=led), keep=("height",)).withColumnRenamed(
        "time", "time_seconds")


def stream_payment_flows(spark: SparkSession, source: str, prior_outputs: DataFrame, work_dir: str,
                         state_partitions: int | None = None, **run) -> DataFrame:
    """Flows of all blocks that have arrived at ``source``; run it again to take in what is new.

    ``prior_outputs`` is the history that inputs are resolved with, next to the
    blocks themselves.  The result does not depend on the order, repeats or
    lateness of lines.  The stream keeps its tables and checkpoint under
    ``work_dir``; undecodable lines are in its table ``quarantine``.  With
    ``state_partitions``, the flows of each batch are dealt out to that many files
    by transaction; Spark chooses by default.
    """
    work_dir = work_dir.rstrip("/")
    state = LedgerState(spark, work_dir)
    table = BatchTable(spark, f"{work_dir}/flows", T.StructType.fromDDL(FLOW_COLUMNS))
    redone = BatchTable(spark, f"{work_dir}/recomputed", T.StructType.fromDDL("tx_hash string"))

    def on_batch(lines: DataFrame, batch_id: int) -> None:
        improved, replaced = state.apply(lines, batch_id)
        redone.write(replaced.select("tx_hash").union(_late_spenders(state, batch_id)).distinct(), batch_id)
        again = redone.read(batch_id + 1).where(F.col("batch") == batch_id).select("tx_hash")
        rows = _changed_flows(state, improved.select("tx_hash").union(again), prior_outputs, batch_id)
        table.write(rows.repartition(state_partitions, "tx_hash") if state_partitions else rows, batch_id)
        state.release()

    run_stream(spark, source, work_dir, on_batch, **run)
    last = redone.read().groupBy("tx_hash").agg(F.max("batch").alias("_last"))
    return (table.read().join(last, "tx_hash", "left").where(F.col("_last").isNull() | (F.col("batch") >= F.col("_last")))
            .select("payer_address", "payee_address", "value", "tx_hash", "height", seconds_to_timestamp("time_seconds").alias("time")))
