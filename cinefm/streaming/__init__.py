"""Structured Streaming jobs: ingest, the training queue and page requests.

Every stream reads its source with a checkpoint and writes each
micro-batch through ``foreachBatch`` under the batch id, committing it
with a marker after the data. A redelivered micro-batch whose marker
exists is skipped, so restarts and replays add nothing.
"""
