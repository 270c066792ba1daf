"""Structured Streaming jobs: ingest of lines and topic records, running aggregates.

All streaming queries here run without a watermark: a trip is stored and
counted however late its time is, as the ingest service always did.
Micro-batches that write several tables use ``foreachBatch`` and overwrite
their own ``batch_id=N`` folder in each table, so a batch that is replayed
after a failure replaces its earlier, possibly partial, output.  Each set of
tables belongs to one checkpoint.
"""
