"""ledgerline: transaction, credit, order and queue analytics on PySpark.

Every job is a plain function over DataFrames; Catalyst plans the work and the
same code runs on a laptop session or a large cluster.

Layout:

* ``sources``   readers and writers: landed text files, partitioned and bucketed
  Parquet, CSV export, JSON reports, catalog tables, JDBC.
* ``functions`` column expressions (typed line items, order-number rule,
  money text, strict number parsing).
* ``operators`` DataFrame -> DataFrame analyses: fraud, credit, orders,
  order change batches, account graphs, models, sketches.
* ``plans``     whole jobs wired from table folders, one function per job.
* ``streaming`` Structured Streaming jobs: queue hand-off, live feed counters,
  incremental ingest and the streaming order job.
"""

__all__ = ["session"]
