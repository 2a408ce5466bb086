"""Incremental ingestion of landed files with Structured Streaming.

Every job reads a landing folder as a file stream, remembers what it has taken in a checkpoint,
and drains all pending files with an `availableNow` trigger; a restart on the same checkpoint
takes only files that landed since. Micro-batches that need more than a projection (binding
fields by header name, rescuing drifted columns, widening a schema) run in `foreachBatch` and
overwrite a `batch_id=N` partition, so a replayed batch cannot duplicate rows.
"""
