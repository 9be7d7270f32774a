"""Structured Streaming jobs that react to inserted rows.

Each job is a transformation of an insert stream (usable on a batch DataFrame as
well) plus a runner that drains the stream to a sink with a checkpoint.  No job
uses a watermark: every insert counts, however late it arrives.  Repeated
inserts are removed with streaming de-duplication on the row id, whose state
lives in the state store (RocksDB where configured) and is restored from the
checkpoint after a restart or a retried batch.
"""
