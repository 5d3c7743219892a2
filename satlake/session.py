"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are tuned for; applied by :func:`recommended_session`.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Raw blocks are megabytes each: Arrow batches to the decoder are capped by
    # bytes, so the small per-row helpers keep the default row count per batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # Parquet row batches of block lines hold whole blocks; keep them short.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def recommended_session(master: str | None = None, app_name: str = "satlake", **conf: str) -> SparkSession:
    """Build (or fetch) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder, which is then set as the
    session's checkpoint folder; a cluster session without it is an error,
    because a machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="satlake-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`checkpoint_root` for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made under :func:`checkpoint_root`."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return it read back.

    For results that several branches of one plan read: each branch then
    scans only the columns it needs instead of recomputing (and re-decoding)
    its own copy, and the lineage ends at the written table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


#: Bytes of blocks that a Python worker takes in at once while a block file is decoded and written.
BLOCK_BATCH_BYTES = 16 * 1024 * 1024


@contextmanager
def small_arrow_batches(spark: SparkSession, max_bytes: int = BLOCK_BATCH_BYTES) -> Iterator[None]:
    """Cap the Arrow batches of the jobs run inside; the session's own setting is back afterwards.

    Spark fills a batch with up to 10,000 rows.  Of blocks that is a whole
    partition, which each Python worker would hold in memory at once.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max_bytes))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each job run inside once it ends; the session's own setting is back afterwards.

    Spark otherwise keeps them until the driver happens to collect garbage, so those of several jobs fill the disks together.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local paths can be opened directly."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED_TO: set[str] = set()
_PACKAGE_ZIP: list[str] = []


def _package_zip() -> str:
    """Zip this package once per process (a driver-side copy for ``addPyFile``)."""
    if not _PACKAGE_ZIP:
        import zipfile

        root = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="satlake-pkg-")
        path = os.path.join(folder, "satlake.zip")
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(root):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.join("satlake", os.path.relpath(full, root)))
        _PACKAGE_ZIP.append(path)
    return _PACKAGE_ZIP[0]


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by the session's Python workers.

    Steps that run Python on executors (the block decoder and the Base58,
    RIPEMD-160 and Merkle helpers) call this, so a session built elsewhere
    needs no worker import path.  It adds the package once per application.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no context to ship through
        return
    if sc.applicationId in _SHIPPED_TO:
        return
    sc.addPyFile(_package_zip())
    _SHIPPED_TO.add(sc.applicationId)
