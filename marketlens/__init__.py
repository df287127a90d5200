"""marketlens: Spark batch and streaming analytics for in-game purchases and flat listings.

The package is organised the way a Spark job is:

* ``marketlens.sources``   declared schemas, table readers and ingest jobs;
* ``marketlens.functions`` Column expressions (exact rounding, labels, day parsing);
* ``marketlens.operators`` schema-agnostic DataFrame -> DataFrame building blocks;
* ``marketlens.plans``     the reports, composed from the operators;
* ``marketlens.streaming`` Structured Streaming versions of the log-driven reports;
* ``marketlens.jobs``      one ``(spark, tables_dir)`` entry point per report.

Every function takes and returns lazy DataFrames.  Nothing here creates a
session or changes its configuration, with one exception: under a ``local``
master with no ``spark.checkpoint.dir``, jobs that need one set a new
temporary folder (see ``marketlens.sources.storage``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
