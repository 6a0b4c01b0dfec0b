"""Structured Streaming jobs: landed feeds read as file streams, merged per micro-batch into
log-structured Parquet tables, restartable from their checkpoints."""
