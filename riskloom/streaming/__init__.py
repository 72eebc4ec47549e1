"""Streaming jobs that update tables incrementally as input files arrive.

The feeds contain duplicate and arbitrarily late rows, so no watermark could bound a stream's
state. Instead, each micro-batch is processed by the batch operators, which handle skewed keys, and
is merged idempotently into stored tables. Combined with Spark's checkpoint of processed files, this
gives every job exactly-once semantics across restarts.

Each ``*_sql`` module holds DuckDB reference queries that validate the corresponding job module.
"""
