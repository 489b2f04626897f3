"""Structured Streaming building blocks: triggered runs, incremental SCD2, running totals."""
