"""tillscope: retail transaction analytics on Apache Spark.

The library is a set of plain functions over DataFrames:

* ``tillscope.sources``    declared schemas, readers and writers (Parquet, CSV, JDBC)
* ``tillscope.functions``  the business rules as native Column expressions and SQL functions
* ``tillscope.operators``  filters, cleaning, joins, sales reports, rankings, fraud screening
* ``tillscope.plans``      batch loads and result-table stores (idempotent writes, audit rows)
* ``tillscope.streaming``  Structured Streaming versions of the timed loads and reports
* ``tillscope.jobs``       ready-to-run jobs that read the input tables from a folder

Operators never collect, read the clock or create a session; time comes in as ``as_of`` and
identity as ``run_id``.  Only stores, loads and streams run Spark actions.
"""

__version__ = "0.1.0"
