"""Structured Streaming jobs over the observation feed.

The feed is read with ``readStream`` and a fixed schema; every job keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off.
Sinks are either Spark's exactly-once file sink or ``foreachBatch`` writers
whose outputs are keyed by batch id, which makes a replayed batch overwrite
rather than duplicate.
"""
