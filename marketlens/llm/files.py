"""Binary files written and read by tasks, in any folder that pyarrow can open.

A task may run twice when an executor is lost, so every attempt writes files
of new names and reports them; only files named in the manifest that Spark
commits afterwards belong to the result.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def open_output(folder: str, stem: str, suffix: str):
    """Create a new file in ``folder``; returns its name and an open stream."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def open_input(folder: str, name: str):
    """Open a file of ``folder`` for sequential and random reads."""
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{path}/{name}")


def commit_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return it read back: evaluated once, free of its lineage."""
    df.write.parquet(path)
    return reread(df.sparkSession, df, path)


def reread(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    return spark.read.schema(df.schema).parquet(path)
