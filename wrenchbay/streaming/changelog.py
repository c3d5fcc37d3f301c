"""The change log read as a stream: exactly-once landing and latest job status.

* Landing drops redelivered copies of a change with a stateful
  `dropDuplicates(change_id)`.  Copies may arrive arbitrarily far apart, so
  the seen ids are kept for good (in the RocksDB state store) rather than
  expired by a watermark.  Spark's file sink commits each batch's files in
  its log, so a restart neither loses nor repeats a change.
* Job status keeps, per job, the status change with the greatest
  (changed_at, change_id); `max` of that struct is order-independent, so a
  late, older change never overrides a newer one and a repeated change is
  harmless.  Changed keys are upserted batch by batch (see
  `wrenchbay.streaming.keyed`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchbay.functions import clean_key, clean_text
from wrenchbay.schema import CHANGE_LOG_SCHEMA
from wrenchbay.streaming.keyed import _exists, _latest, read_stream, use_rocksdb_state


def _read(spark: SparkSession, source: str, max_files: int | None, file_glob: str | None) -> DataFrame:
    return read_stream(spark, source, CHANGE_LOG_SCHEMA, max_files, file_glob)


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": "10 seconds"}


def start_change_log_landing(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True, file_glob: str | None = None,
):
    use_rocksdb_state(spark)
    return (
        _read(spark, source, max_files, file_glob)
        .dropDuplicates(["change_id"])
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now))
        .start()
    )


def landed_changes(spark: SparkSession, out: str) -> DataFrame:
    if not _exists(spark, out):
        return spark.createDataFrame([], CHANGE_LOG_SCHEMA)
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(out)


def start_service_status(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True, file_glob: str | None = None,
):
    use_rocksdb_state(spark)
    latest = (
        _read(spark, source, max_files, file_glob)
        .filter(
            (F.col("target_table") == "service")
            & (F.col("op") == "update")
            & (F.col("column_name") == "service_status")
            & F.col("new_value").isNotNull()
        )
        .select(
            clean_key("row_key").alias("service_id"),
            F.struct("changed_at", "change_id", clean_text("new_value").alias("status")).alias("change"),
        )
        .groupBy("service_id")
        .agg(F.max("change").alias("latest"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now))
        .start()
    )


def service_status_table(spark: SparkSession, out: str) -> DataFrame:
    schema = "service_id string, service_status string, status_changed_at timestamp"
    if not _exists(spark, out):
        return spark.createDataFrame([], schema)
    return _latest(spark.read.parquet(out), "service_id").select(
        "service_id",
        F.col("latest.status").alias("service_status"),
        F.col("latest.changed_at").alias("status_changed_at"),
    )
