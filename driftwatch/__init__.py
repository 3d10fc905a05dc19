"""driftwatch: reconcile desired saved-search configs with observed service state on Spark.

Every table carries an ``account_id`` so one job handles any number of accounts.
The public surface is plain functions from DataFrames to DataFrames:

* ``driftwatch.functions``  – Column expressions (template rendering, tag variable names,
  TOML text encoding).
* ``driftwatch.sources``    – typed readers for the state tables and parsers for landed
  JSON responses and TOML config uploads; versioned table writers.
* ``driftwatch.operators``  – reusable relational building blocks (variable maps,
  templatizing, rendering, change sets, skew-safe joins and numbering).
* ``driftwatch.plans``      – the end-to-end jobs: pull, diff, sync, push, landed-data
  refresh, history and audit reports.
* ``driftwatch.streaming``  – Structured Streaming versions of the refresh jobs.
"""

__version__ = "0.1.0"
