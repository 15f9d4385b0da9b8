"""Continuous versions of the jobs, on Structured Streaming with restart-safe sinks.

Each stream reads a landing folder with a declared schema and handles every
micro-batch with ``foreachBatch``.  Sinks are keyed so that replaying a batch
after a stop (Spark replays the last uncommitted one) never writes a row twice:
new keys are anti-joined against what the sink already holds, and that lookup
is pruned to the partitions (fetch days) the batch touches.  No watermark is
needed, so rows that land weeks late are still taken.
"""
