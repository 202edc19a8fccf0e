"""Feeding test rows to a file stream source, one file per micro-batch."""

from __future__ import annotations

import glob
import os
import time

from commentpulse.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA


class FileFeed:
    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder
        self.n = 0
        self.t = time.time() - 10_000
        os.makedirs(folder, exist_ok=True)

    def add(self, comments: list[dict]) -> None:
        staging = f"{self.folder}-staging-{self.n}"
        rows = [tuple(c[k] for k in COMMENT_COLUMNS) for c in comments]
        self.spark.createDataFrame(rows, COMMENT_SCHEMA).coalesce(1).write.parquet(staging)
        for f in sorted(glob.glob(f"{staging}/part-*.parquet")):
            dest = f"{self.folder}/{self.n:05d}.parquet"
            os.rename(f, dest)
            os.utime(dest, (self.t, self.t))
            self.t += 1
            self.n += 1
