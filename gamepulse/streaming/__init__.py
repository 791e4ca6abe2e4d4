"""Structured Streaming jobs over the append-only landing folders.

Every job reads landed responses with the fixed landing schema, keeps its
progress in a checkpoint and writes each micro-batch into its own
``batch=<id>`` partition with an overwrite. A replayed batch therefore
rewrites exactly its own rows, and a batch never reads the partition it is
writing. Readers resolve the stored rows to the current state (newest row
per key), so results do not depend on how rows were split into batches.
"""
