"""cairn: model-lifecycle data work on Spark DataFrames.

The package turns the data work around training and serving models into
distributed Spark jobs: incremental weather ingest with drift gates, feature
preparation and splits, multi-step forecast windows, model fitting and search
over run history, champion selection, nearest-neighbour explanations and batch
or streaming scoring.

Layout:

* ``sources``   readers and writers (Parquet tables, CSV, JDBC, snapshots)
* ``functions`` column expressions shared by operators (hashing, JSON, arrays)
* ``operators`` schema-generic ``DataFrame -> DataFrame`` operators by domain
* ``models``    estimators, fitted-model helpers and trial search
* ``streaming`` Structured Streaming jobs
* ``plans``     named queries over a folder of tables, and whole jobs
"""

__all__ = ["sources", "functions", "operators", "models", "streaming", "plans"]
