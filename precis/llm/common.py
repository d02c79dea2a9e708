"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.session import fresh_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no more than the tasks it was running.
    """
    path = fresh_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def fold(key: str, parts: int) -> Column:
    """Fold number of a row: CRC-32 of the key's decimal text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


class RecentCache(dict):
    """A dictionary of at most about ``2 * size`` entries that keeps what was used lately.

    Keys longer than ``LONGEST`` are not kept, so that its memory has a bound.

    ``make`` gets a missing key and returns its value. When the young half is
    full it becomes the old half; entries of the old half that are asked for
    again move back.
    """

    LONGEST = 200

    def __init__(self, make, size: int):
        super().__init__()
        self.make, self.size, self.old = make, size, {}

    def __missing__(self, key):
        if len(key) > self.LONGEST:
            return self.make(key)
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
