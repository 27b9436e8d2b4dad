"""Machine-health analytics for a fleet of CNC mills, built on Spark DataFrames.

Sub-packages:

* ``sources``   – fixed schemas and readers for the eight machine-health tables
  (Parquet or CSV), with file-order capture for last-row-wins lookups.
* ``functions`` – column expressions: text normalization, strict ISO timestamp,
  number and flag parsing, graph identifiers and typed literals.
* ``operators`` – DataFrame-to-DataFrame jobs: ingest and quarantine, profiling,
  the knowledge graph and its queries, the overheat Bayesian network,
  maintenance analytics and fleet reports.
* ``plans``     – the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` – Structured Streaming ingest and alerting with restartable,
  idempotent sinks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
