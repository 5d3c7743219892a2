"""Follow the chain's tip: transactions of the main chain, kept right when a competing branch wins.

Each batch stores its block headers and transactions once.  It then finds the
main chain among all headers so far and writes only the blocks whose standing
changed.  A branch that loses thereby withdraws its transactions without any
of them being rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satlake.operators import chain, tables
from satlake.operators.analytics import output_total
from satlake.session import stage
from satlake.streaming.ledger_stream import QUARANTINE_SCHEMA, decode_batch, run_stream
from satlake.streaming.state import BatchTable

HEADER_SCHEMA = T.StructType([T.StructField("block_hash", T.StringType()), T.StructField("prev_hash", T.StringType()),
                              T.StructField("height", T.LongType())])
TRANSACTION_SCHEMA = T.StructType([T.StructField("tx_hash", T.StringType()),
                                   T.StructField("block_hash", T.StringType()),
                                   T.StructField("tx_value", T.LongType())])
STANDING_SCHEMA = T.StructType([T.StructField("block_hash", T.StringType()), T.StructField("height", T.LongType()),
                                T.StructField("is_main", T.BooleanType())])


class ChainState:
    """Headers, transactions and the standing of each block, under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str):
        root = work_dir.rstrip("/")
        self.headers = BatchTable(spark, f"{root}/headers", HEADER_SCHEMA)
        self.transactions = BatchTable(spark, f"{root}/transactions", TRANSACTION_SCHEMA)
        self.standing = BatchTable(spark, f"{root}/standing", STANDING_SCHEMA)
        self.quarantine = BatchTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Store a batch of ``(line, source_file, row_no)`` rows and update the standing of all blocks."""
        decoded, failed = decode_batch(lines)
        self.quarantine.write(failed, batch_id)
        self.headers.write(chain.distinct_blocks(decoded), batch_id)
        self.transactions.write(
            tables.transactions(decoded).select("tx_hash", "block_hash", output_total().alias("tx_value")), batch_id)
        decoded.unpersist()
        known = (self.headers.read(batch_id + 1).groupBy("block_hash")
                 .agg(F.min("prev_hash").alias("prev_hash"), F.min("height").alias("height")))
        now = chain.with_main_flag(stage(known, "headers")).select("block_hash", "height", "is_main")
        before = self.standing.latest(["block_hash"], batch_id).select("block_hash", "height", "is_main")
        self.standing.write(now.join(before, ["block_hash", "height", "is_main"], "left_anti"), batch_id)

    def main_transactions(self) -> DataFrame:
        """Transactions that a main block holds now: ``(tx_hash, height, block_hash, tx_value)``."""
        main = self.standing.latest(["block_hash"]).where("is_main")
        return chain.transaction_status(self.transactions.read(), main).select(
            "tx_hash", "height", "block_hash", "tx_value")


def stream_main_chain(spark: SparkSession, source: str, work_dir: str, **run) -> DataFrame:
    """Read block lines as they arrive and return the transactions of the main chain.

    Blocks may come before their parents, late or repeatedly.  A restart goes on
    from the checkpoint in ``work_dir``.
    """
    state = ChainState(spark, work_dir)
    run_stream(spark, source, work_dir, state.apply, **run)
    return state.main_transactions()
