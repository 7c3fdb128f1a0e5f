"""Incremental jobs on Structured Streaming.

Ingestion runs one ``foreachBatch`` per micro-batch that is idempotent by
batch id: every output of batch N lives in its own ``batch_id=N`` folder
and is overwritten if the batch is replayed after a failure, so a restart
from the checkpoint neither loses nor repeats an event.
"""
