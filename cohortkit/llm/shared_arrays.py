"""Ship read-only arrays to the executors as files that their tasks memory-map."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from cohortkit.session import shared_dir

#: Values handed over at once, to keep the copies on the way small.
STEP = 1 << 18


def share_arrays(spark: SparkSession, arrays: list[np.ndarray]) -> str:
    """Write int32 arrays as one file in the shared folder and register it with Spark; returns its name.

    Every executor, also one that starts later, copies the file once; all its
    Python workers map the same pages.
    """
    name = f"arrays-{uuid.uuid4().hex}.bin"
    head = np.array([len(arrays), *map(len, arrays)], np.int32)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        for array in (head, *arrays):
            for k in range(0, len(array), STEP):
                out.write(bytearray(array[k:k + STEP].astype(np.int32).tobytes()))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toUri().toString())
    return name


def open_arrays(name: str) -> list[np.ndarray]:
    """In a task: views of the arrays shared under ``name``."""
    data = np.memmap(SparkFiles.get(name), np.int32, "r")
    cuts = np.cumsum([1 + data[0], *data[1:1 + data[0]]])
    return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def joined(views: list[np.ndarray]) -> np.ndarray:
    """Neighbouring views of one shared file as a single view."""
    size = sum(map(len, views))
    return np.lib.stride_tricks.as_strided(views[0], (size,), (views[0].itemsize,), writeable=False)
