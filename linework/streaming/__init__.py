"""Structured Streaming versions of the jobs.

Each function takes a streaming DataFrame of landing rows (the landing
schema, read with ``spark.readStream``), an output folder and a checkpoint
folder, and starts a query.  The checkpoint holds the source offsets and
the operator state, so a stopped query restarts where it stopped without
losing or repeating a row.  Result tables that change in place are
published whole after each micro-batch as a committed version (``complete``
mode through ``foreachBatch``; a replayed batch is published once), read with
:func:`linework.plans.tables.read_latest`; append-only results use the file
sink, whose commit log makes them exactly-once.

State grows with the number of distinct keys; on a cluster, configure the
RocksDB state store provider for large state.
"""
