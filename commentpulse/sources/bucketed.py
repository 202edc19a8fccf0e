"""Stored tables dealt to buckets by a key, for joins that don't move them.

A table grows by loads. Each load is a partition of its own, split into the same
number of buckets by the key's hash and sorted by the key in each bucket, so a join
on the key shuffles only the other side. Writing a load again replaces it.

The table lives in its folder: a later session that names the same folder, columns and
key goes on with it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from commentpulse.session import matching_names

COUNT = "buckets"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class BucketedTable:
    """The table in ``folder`` with the columns ``schema``, bucketed by ``key``.

    The number of ``buckets`` stays the same for the life of the folder; without one, a new
    table gets as many as ``spark.sql.shuffle.partitions``. Choose it so that a bucket of
    the grown table fits a task, and no smaller than that setting: Spark moves a table
    that would leave a join with fewer tasks.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, buckets: int | None = None):
        stored = matching_names(spark, f"{folder}/{COUNT}=*")
        buckets = int(stored[0].removeprefix(f"{COUNT}=")) if stored else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark, self.key, self.buckets, self.folder = spark, key, buckets, f"{folder}/{COUNT}={buckets}"
        self.name = "bucketed_" + hashlib.md5(f"{self.folder} {schema} {key}".encode()).hexdigest()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}, load STRING) USING parquet PARTITIONED BY (load) "
                  f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION {_quoted(self.folder)}")
        self.columns = [c for c in spark.table(self.name).columns if c != "load"]

    def write(self, rows: DataFrame, load: str) -> None:
        """Store ``rows`` as ``load``, replacing what it held; one file for each bucket.

        ``rows`` must not read the table itself; store them elsewhere first.
        """
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (load = {_quoted(load)}) SELECT * FROM {{rows}}",
                       rows=rows.select(self.columns).repartition(self.buckets, self.key))

    def read(self, without: str | None = None) -> DataFrame:
        """The rows of all loads, or of all but one."""
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        return (rows if without is None else rows.filter(rows.load != without)).select(self.columns)
