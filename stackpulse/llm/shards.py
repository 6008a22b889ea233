"""Arrays in the shared folder that workers map into memory.

Spark writes one file for each shard through its own committer, so the bytes
arrive whole even if a task is run twice.  Storage that workers can't open as
files is copied to each executor by Spark first.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.session import new_output_dir


@dataclass(frozen=True)
class Shards:
    """Files of one kind: equally long columns, one after another, in each."""

    folder: str
    copied: bool
    names: dict[int, str]
    columns: tuple[tuple[str, str], ...]

    def open(self, shard: int) -> dict[str, np.ndarray]:
        """The columns of one shard, mapped read-only; empty ones if it has no file."""
        if shard not in self.names:
            return {name: np.zeros(0, kind) for name, kind in self.columns}
        path = os.path.join(SparkFiles.get(self.folder) if self.copied else self.folder, self.names[shard])
        data = np.memmap(path, np.uint8, "r")
        rows = len(data) // sum(np.dtype(kind).itemsize for _, kind in self.columns)
        found, at = {}, 0
        for name, kind in self.columns:
            size = rows * np.dtype(kind).itemsize
            found[name] = data[at:at + size].view(kind)
            at += size
        return found


def write_shards(df: DataFrame, name: str, columns: tuple[tuple[str, str], ...]) -> Shards:
    """Write (shard, data): for each shard the bytes of all its columns.

    The widest columns must come first, so that all are aligned.  The text
    writer ends each file with a line break, which readers leave out.
    """
    spark = df.sparkSession
    folder = new_output_dir(spark, name)
    df.select("shard", F.col("data").cast("string").alias("value")).write.partitionBy("shard").text(folder)
    names = {}
    for file in spark.read.text(folder).inputFiles():
        found = re.search(r"shard=(\d+)/[^/]+$", unquote(urlparse(file).path))
        names[int(found[1])] = found[0]
    local = urlparse(folder).scheme in ("", "file")
    if not local:
        spark.sparkContext.addFile(folder, recursive=True)
    return Shards(urlparse(folder).path if local else os.path.basename(folder), not local, names, columns)
