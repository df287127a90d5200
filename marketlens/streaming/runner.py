"""Running the streaming jobs: file sources, idempotent per-batch sinks, restarts.

Every streaming job reads its input folder with Spark's file stream source
and a declared schema, and keeps its progress (offsets and commits) under a
checkpoint folder it is given.  Restarting a job with the same checkpoint and
output folders resumes after the last committed batch; Spark re-runs a batch
that was cut off with the same input rows and the same batch id.

Sinks are of two kinds:

* Row sinks (clean purchases, quarantines) use Spark's file sink, which
  commits each batch's files in its own log and so writes every row exactly
  once across restarts.
* Aggregating jobs write, per batch, a partial aggregate of that batch at a
  fine grain (for example day, item and buyer), folded together with earlier
  batches (``marketlens.streaming.folds``).  A re-run batch replaces its own
  partials instead of adding to them.  The result table is the partials
  merged by a second aggregation, so late rows simply add to their own group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from marketlens.sources.schemas import SCHEMAS
from marketlens.streaming.folds import FoldedBatches


def stream_pattern(tables_dir: str, name: str) -> str:
    """A path the file stream source can watch for table ``name``.

    The source watches folders; a pattern matching just the table's name
    makes it take a single-file table as well as a folder of parts.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parq[u]et"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files under ``path``, in file order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    return read_stream(spark, stream_pattern(tables_dir, name), SCHEMAS[name], files_per_batch)


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def partials_sink(
    partial: Callable[[DataFrame], DataFrame],
    partials: FoldedBatches,
    after_batch: Callable[[SparkSession, int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: write this batch's partials, so a re-run replaces them."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        partials.write(partial(batch), batch_id + 1)
        if after_batch:
            after_batch(batch.sparkSession, batch_id)

    return sink


def start_partials(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    partials: FoldedBatches,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    after_batch: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Start a query that adds ``partial(batch)`` to ``partials`` per micro-batch."""
    writer = stream.writeStream.foreachBatch(partials_sink(partial, partials, after_batch)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def finished_batches(spark: SparkSession, checkpoint: str) -> int:
    """How many batches a query with this checkpoint folder has finished, by its commit log."""
    try:
        log = spark.read.format("binaryFile").load(f"{checkpoint}/commits").select(F.regexp_extract("path", r"/(\d+)$", 1).alias("batch"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    last = log.agg(F.max(F.expr("try_cast(batch AS int)"))).first()[0]
    return 0 if last is None else last + 1


def partial_schema(stream: DataFrame, partial: Callable[[DataFrame], DataFrame]) -> StructType:
    """The schema ``partial`` gives for a batch of ``stream`` (planned on an empty batch)."""
    spark = stream.sparkSession
    return partial(spark.createDataFrame([], stream.schema)).schema
