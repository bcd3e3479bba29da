"""Incremental sync of operational order tables into date-partitioned analytics tables, on Spark.

Modules:

* ``functions`` - column expressions: time zones, dayparts, delivery slots,
  JSON payload fields and the nested order total;
* ``operators`` - DataFrame operators: creation-time windows, latest version
  per key, the horizon upsert, reports, audits and schedule checks;
* ``sources`` / ``sinks`` - windowed JDBC and Parquet reads, and the
  in-place upsertable partitioned table;
* ``plans`` - the food and grocery presets and the sync jobs built on them;
* ``streaming`` - the same work driven by Structured Streaming;
* ``queries`` - named jobs over a folder of order tables at the standard run time.
"""
