"""Access to one shop's tables: raw, conformed on demand, and the change log."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wrenchbay.operators.conform import Conformed, conform
from wrenchbay.schema import TABLES
from wrenchbay.sources.raw import read_change_log, read_raw


class Shop(Mapping):
    """A mapping of table name to conformed DataFrame, built lazily.

    `shop["bills"]` is `conform_bills` of the raw export; nothing runs until an
    action, and each table is conformed once per `Shop`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._conformed: dict[str, Conformed] = {}
        self._kept: dict[str, DataFrame] = {}

    def persist(self, *names: str) -> "Shop":
        """Keep these conformed tables (memory, spilling to disk) for jobs that
        read them several times; call `unpersist` when done."""
        for name in names or tuple(TABLES):
            if name not in self._kept:
                self._kept[name] = self.conformed(name).kept.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        for df in self._kept.values():
            df.unpersist()
        self._kept.clear()

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def conformed(self, name: str) -> Conformed:
        if name not in self._conformed:
            self._conformed[name] = conform(self.raw(name), TABLES[name])
        return self._conformed[name]

    def change_log(self) -> DataFrame:
        return read_change_log(self.spark, self.root)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        if name in self._kept:
            return self._kept[name]
        return self.conformed(name).kept

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)
