"""Continuous ingest of a keyed shop table, exactly once, late rows included.

Raw rows arrive as files.  Each micro-batch is typed and checked row by row
(no shuffle); rows that break a rule go to an append-only quarantine through
Spark's file sink, which records committed files in its own log and so never
writes a batch twice.

The keyed part cannot be append-only: a key may first arrive as one version
and later as a disagreeing one, and must then leave the typed table.  A
streaming aggregation keeps, per key, the least and greatest version seen
(`min`/`max` of the row struct; equal means one version) in the checkpointed
state store.  Each micro-batch emits only the keys it changed; `foreachBatch`
writes them to a folder named by the batch id (rewritten whole if the batch
is retried).  Readers take the newest row per key.  Keys whose versions disagree
are written to `conflicts` too, with their least and greatest version.

Daily totals keep, per key, the same least and greatest version, when its first
and its latest row arrived, and what the first one adds to its day.  Spark's
aggregation holds all of this, so no key costs a call into Python.  A batch
adds the keys that start to count to the totals of their days, and takes off
those that stop because a disagreeing version came.  The keys that disagree are
noted by batch, as a key is taken off only once; apart from them, a batch's cost
grows with the batch, not with the history.  Batches are told apart by their
start times, so the clock must not go back between them.

State grows with the number of distinct keys, because copies and conflicts
may arrive arbitrarily late; the RocksDB state store keeps it on local disk
and in the checkpoint rather than in the JVM heap.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wrenchbay.operators.conform import RAW, REASON, quarantine_rows, typed_rows
from wrenchbay.schema import TABLES, Table
from wrenchbay.sources.store import read_current, read_pointer, write_pointer, write_versioned

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_stream(
    spark: SparkSession, source: str, schema, max_files: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Parquet files arriving in the folder `source` (only names matching `file_glob`)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def stream_folder(spark: SparkSession, base: str, source: str) -> str:
    """The folder under `base` where a stream over `source` keeps its output and progress.

    A stream never reads a file again that was replaced under its old name.  So
    the files are noted at every start, and once one of them has changed since,
    the stream gets a new folder and reads everything afresh.  Files that were
    taken away change nothing.
    """
    files = spark.read.format("binaryFile").load(source).select("path", F.struct("modificationTime", "length").alias("stamp"))
    folder = read_pointer(spark, base)
    if folder is not None:
        known = read_current(spark, f"{folder}/files").withColumnRenamed("stamp", "known")
        if not known.join(files, "path").filter(F.col("known") != F.col("stamp")).isEmpty():
            folder = None
    if folder is None:
        folder = f"{base}/{uuid.uuid4().hex}"
    write_versioned(files, f"{folder}/files")
    write_pointer(spark, base, folder)
    return folder


@dataclass(frozen=True)
class DailyTotals:
    """Per-day totals of a keyed table: the day column and, per measure, the
    column expression of one row's contribution and its SQL type (a sum of
    contributions gives the measure)."""

    day: str
    contributions: Callable[[], dict[str, Column]]
    types: dict[str, str]
    name: str = "daily"

    def measures(self) -> list[Column]:
        return [F.sum(expr).cast(self.types[n]).alias(n) for n, expr in self.contributions().items()]


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _latest(df: DataFrame, key: str) -> DataFrame:
    """Newest row per key across batch folders (by the `batch` partition column)."""
    newest = F.max_by(F.struct(*[c for c in df.columns if c not in (key, "batch")]), "batch")
    return df.groupBy(key).agg(newest.alias("_v")).select(key, "_v.*")


def key_states(spark: SparkSession, out: str, key: str) -> DataFrame | None:
    path = f"{out}/keys"
    if not _exists(spark, path):
        return None
    return _latest(spark.read.parquet(path), key)


def typed_table(spark: SparkSession, out: str, table: Table) -> DataFrame:
    """The typed table as of the last completed batch: keys with one version."""
    states = key_states(spark, out, table.key)
    if states is None:
        return spark.createDataFrame([], table.output_schema)
    return states.filter(F.col("lo").eqNullSafe(F.col("hi"))).select("lo.*")


def daily_table(spark: SparkSession, out: str, totals: DailyTotals) -> DataFrame | None:
    path = f"{out}/{totals.name}"
    if not _exists(spark, path):
        return None
    return _latest(spark.read.parquet(path), totals.day).filter(F.col("_rows") > 0).drop("_rows")


def start_keyed_ingest(
    spark: SparkSession,
    source: str,
    table: Table | str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Start the two streaming queries (quarantine and key states) and return them.

    `source` is the folder files arrive in; `file_glob` picks this table's files.
    """
    spec = TABLES[table] if isinstance(table, str) else table
    use_rocksdb_state(spark)
    typed = typed_rows(read_stream(spark, source, spec.raw_schema, max_files, file_glob), spec)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}

    bad = typed.filter(F.col(REASON).isNotNull()).withColumn("_status", F.lit("invalid"))
    quarantine = (
        quarantine_rows(spec, bad)
        .writeStream.format("parquet")
        .option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**trigger)
        .start()
    )

    version = F.struct(*[F.col(c) for c in spec.column_names])
    states = (
        typed.filter(F.col(REASON).isNull())
        .drop(REASON, RAW)
        .groupBy(spec.key)
        .agg(F.min(version).alias("lo"), F.max(version).alias("hi"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/keys/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        # Read back, so that the state is not computed twice.
        disagreeing = spark.read.schema(batch.schema).parquet(path).filter(~F.col("lo").eqNullSafe(F.col("hi")))
        disagreeing.select(F.inline(F.array("lo", "hi"))).write.mode("overwrite").parquet(f"{out}/conflicts/batch={batch_id}")

    keyed = (
        states.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{checkpoint}/keys")
        .trigger(**trigger)
        .start()
    )
    return quarantine, keyed


def start_daily_totals(
    spark: SparkSession,
    source: str,
    table: Table | str,
    out: str,
    checkpoint: str,
    totals: DailyTotals,
    max_files: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Keep per-day totals of a keyed table up to date as its rows arrive.

    Rows are typed and checked; per key, an aggregation tells whether the key
    counts (exactly one version seen) and whether it is new in this batch.  Each
    micro-batch changes the totals of the days it touched and writes those
    days' new totals under its batch id.
    """
    spec = TABLES[table] if isinstance(table, str) else table
    use_rocksdb_state(spark)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    names = list(totals.types)
    typed = typed_rows(read_stream(spark, source, spec.raw_schema, max_files, file_glob), spec)
    version = F.struct(*[F.col(c) for c in spec.column_names if c != spec.key])
    adds = [expr.cast(totals.types[n]).alias(n) for n, expr in totals.contributions().items()]
    states = (
        typed.filter(F.col(REASON).isNull())
        # In a stream this is the start of the micro-batch, which a retried batch keeps.
        .withColumn("_arrived", F.current_timestamp())
        .select(spec.key, "_arrived", version.alias("_version"),
                F.struct("_arrived", F.col(totals.day).alias("day"), *adds).alias("_first"))
        .groupBy(F.col(spec.key).alias("key"))
        .agg(F.min("_version").alias("lo"), F.max("_version").alias("hi"),
             F.min("_first").alias("first"), F.max("_arrived").alias("latest"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        day = totals.day
        path, changes_path = f"{out}/{totals.name}", f"{out}/{totals.name}_changes"
        new, disagrees = F.col("first._arrived") == F.col("latest"), ~F.col("lo").eqNullSafe(F.col("hi"))
        # One row per day for the keys that start to count, and one per key that disagrees; copies of known keys change nothing.
        changes = batch.filter(new | disagrees).groupBy(
            F.col("first.day").alias(day), F.when(disagrees, F.col("key")).alias("disagreeing"), new.alias("new")
        ).agg(*[F.sum(f"first.{n}").cast(totals.types[n]).alias(n) for n in names], F.count(F.lit(1)).alias("_rows"))
        changes.write.mode("overwrite").parquet(f"{changes_path}/batch={batch_id}")
        written = session.read.schema(StructType([*changes.schema, StructField("batch", LongType())])).parquet(changes_path)
        now = written.filter(F.col("batch") == batch_id)
        earlier = written.filter((F.col("batch") < batch_id) & F.col("disagreeing").isNotNull()).select("disagreeing")
        stopped = now.filter(F.col("disagreeing").isNotNull() & ~F.col("new")).join(earlier, "disagreeing", "left_anti")
        change = now.filter(F.col("disagreeing").isNull()).select(day, *names, "_rows").unionByName(
            stopped.select(day, *[(-F.col(n)).alias(n) for n in [*names, "_rows"]]))
        if _exists(session, path):
            previous = _latest(session.read.parquet(path).filter(F.col("batch") < batch_id), day)
            change = change.unionByName(previous.join(change.select(day), day, "left_semi").select(day, *names, "_rows"))
        merged = change.groupBy(day).agg(*[F.sum(n).cast(totals.types[n]).alias(n) for n in names], F.sum("_rows").alias("_rows"))
        merged.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return (
        states.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{checkpoint}/{totals.name}")
        .trigger(**trigger)
        .start()
    )


def run_to_end(queries) -> None:
    """Wait for availableNow queries to finish, re-raising a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


__all__ = [
    "DailyTotals", "start_keyed_ingest", "start_daily_totals", "typed_table", "daily_table", "run_to_end",
    "key_states", "use_rocksdb_state", "read_stream", "stream_folder",
]
