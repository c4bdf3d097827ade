"""Streaming sinks and the runner.

* ``ChangelogSink``: a ``foreachBatch`` writer for ``update``-mode queries.
  Each micro-batch's changed rows go to their own folder
  ``batch=<id>/attempt=<uuid>``. A batch replayed after a failure is skipped
  if an earlier attempt committed (has ``_SUCCESS``), and readers take one
  committed attempt per batch, so nothing is doubled and nothing is ever
  deleted or overwritten. ``read_table`` turns the folder into the current
  table: the latest row per key across batches, with rows flagged as deleted
  removed. A tombstone removes a key and a later write brings it back.
* Append-only results use Spark's file sink, which commits each batch once
  through its metadata log, so a restart neither repeats nor loses rows.
* ``start`` starts a query whose state lies on disk; ``run_available_now`` runs
  one over everything available and waits.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COLUMN = "batch"
DELETED_COLUMN = "_deleted"


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold a ``_SUCCESS`` marker (one listing on the driver)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return sorted(str(st.getPath().getParent().toString()) for st in (found or []))


SNAPSHOT = "snapshot"


class ChangelogSink:
    """Per-batch folders of changed rows under ``path``; idempotent on batch replay.

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also
    writes a snapshot of the current table (see ``compact``).
    """

    def __init__(self, path: str, keys: str | Sequence[str] | None = None, compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        if not committed(batch.sparkSession, f"{folder}/attempt=*"):
            batch.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")
        if self.compact_every and self.keys is not None and batch_id > 0 and batch_id % self.compact_every == 0:
            compact(batch.sparkSession, self.path, self.keys, upto=batch_id)


def _by_id(folders: list[str], kind: str) -> dict[int, str]:
    chosen: dict[int, str] = {}
    for folder in folders:
        chosen.setdefault(int(folder.rsplit(f"{kind}=", 1)[1].split("/", 1)[0]), folder)
    return chosen


def has_changes(spark: SparkSession, path: str, before: int) -> bool:
    """Whether a batch earlier than ``before`` has been committed under ``path``."""
    return any(n < before for n in _by_id(committed(spark, f"{path.rstrip('/')}/{BATCH_COLUMN}=*/attempt=*"), BATCH_COLUMN))


def read_changes(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Rows of a changelog sink with their ``batch`` id, one committed attempt per batch.

    If a committed snapshot exists, its rows stand for all batches up to its
    id and only later batches are read.
    """
    base = path.rstrip("/")
    batches = _by_id(committed(spark, f"{base}/{BATCH_COLUMN}=*/attempt=*"), BATCH_COLUMN)
    snapshots = _by_id(committed(spark, f"{base}/{SNAPSHOT}=*/attempt=*"), SNAPSHOT)
    if before is not None:
        batches, snapshots = ({n: f for n, f in found.items() if n < before} for found in (batches, snapshots))
    since = max(snapshots, default=-1)
    later = [folder for n, folder in sorted(batches.items()) if n > since]
    frames = []
    if snapshots:
        frames.append(spark.read.parquet(snapshots[since]).withColumn(BATCH_COLUMN, F.lit(since).cast("long")))
    if later:
        # One read for all batches; their ids come from the folder names.
        read = spark.read.option("basePath", base).parquet(*later)
        frames.append(read.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long")).drop("attempt"))
    if not frames:
        raise FileNotFoundError(f"no committed batch under {path}")
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1], allowMissingColumns=True)


def compact(spark: SparkSession, path: str, keys: str | Sequence[str], upto: int | None = None) -> int:
    """Write the current table as of batch ``upto`` (default: the last committed) as a snapshot.

    Readers then skip the batches it covers. Old batch folders stay in place;
    nothing is deleted. Returns the snapshot's batch id.
    """
    base = path.rstrip("/")
    changes = read_changes(spark, base)
    if upto is None:
        upto = max(_by_id(committed(spark, f"{base}/{BATCH_COLUMN}=*/attempt=*"), BATCH_COLUMN))
    if committed(spark, f"{base}/{SNAPSHOT}={upto}/attempt=*"):
        return upto
    current = latest_rows(changes.where(F.col(BATCH_COLUMN) <= upto), keys)
    if DELETED_COLUMN in changes.columns:
        current = current.withColumn(DELETED_COLUMN, F.lit(False))
    current.write.mode("errorifexists").parquet(f"{base}/{SNAPSHOT}={upto}/attempt={uuid.uuid4().hex}")
    return upto


def latest_rows(changes: DataFrame, keys: str | Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Last row per key of changelog rows carrying a ``batch`` column, deleted keys removed.

    ``order`` breaks ties within one batch (normally one row per key and batch).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    last = changes.groupBy(*keys).agg(
        F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in order], F.struct(*cols).alias("row"))).alias("m")
    )
    out = last.select(*keys, "m.row.*")
    if DELETED_COLUMN in cols:
        out = out.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    return out


def read_table(
    spark: SparkSession, path: str, keys: str | Sequence[str], order: Sequence[str] = (), before: int | None = None
) -> DataFrame:
    """Current table of a changelog sink, or that before a batch: the last row per key, deleted keys removed."""
    return latest_rows(read_changes(spark, path, before), keys, order)


STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.maxMemoryUsageMB": "1000",
    # Counting the rows of a store takes another look-up for each row written.
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def start(spark: SparkSession, writer: DataStreamWriter, least_partitions: int = 0) -> StreamingQuery:
    """Start a query whose state lies on the executors' disks, with a bounded part of it in memory.

    Spark's default store holds all state on the heap: every coordinate seen
    and every key. What the session sets itself stays. A query keeps the
    settings it was started with, so the session gets its own back at once.
    The state of a new query has as many partitions as the session shuffles
    to, and ``least_partitions`` at least.
    """
    partitions = shuffle_partitions(spark)
    added = {name: value for name, value in STATE_ON_DISK.items() if spark.conf.get(name, None) is None}
    for name, value in added.items():
        spark.conf.set(name, value)
    spark.conf.set(SHUFFLE_PARTITIONS, max(partitions, least_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)
        for name in added:
            spark.conf.unset(name)


def run_available_now(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, least_partitions: int = 0) -> None:
    """Process all input available now, then stop; raises if the query failed."""
    q = start(spark, writer.option("checkpointLocation", checkpoint).trigger(availableNow=True), least_partitions)
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
