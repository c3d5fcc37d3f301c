"""Writing tables so that a rerun replaces, never appends, and a reader never
sees a half-written table.

Each write goes to a new version folder under the table's location; a small
pointer file is swapped afterwards.  This also makes it safe to rewrite a
table that the new contents were computed from: the old version is still on
disk while the new one is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_POINTER = "_CURRENT"


def write_versioned(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Write `df` as a new version of the table at `location`; return its path."""
    version = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    write_pointer(df.sparkSession, location, version)
    return version


def write_pointer(spark: SparkSession, location: str, text: str) -> None:
    """Write the pointer, one line, beside the old one and rename it over, so that a reader never finds it empty."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = fs.Path(f"{location.rstrip('/')}/{_POINTER}")
    fresh = fs.Path(f"{location.rstrip('/')}/.{_POINTER}.{uuid.uuid4().hex}")
    out = fresh.getFileSystem(conf).create(fresh, True)
    out.write(bytearray(text.encode()))
    out.close()
    rename = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = fs.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    files.rename(files.makeQualified(fresh), files.makeQualified(target), options)


def read_pointer(spark: SparkSession, location: str) -> str | None:
    """The line that the location's pointer holds, or None where there is none yet."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{_POINTER}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line.strip()


def current_version(spark: SparkSession, location: str) -> str:
    version = read_pointer(spark, location)
    if version is None:
        raise FileNotFoundError(f"no table is stored at {location}")
    return version


def read_current(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, location))


def replace_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at `location` with `df` and return the stored table."""
    version = write_versioned(df, location, partition_by)
    return df.sparkSession.read.parquet(version)
