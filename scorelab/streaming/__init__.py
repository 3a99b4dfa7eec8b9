"""Structured Streaming jobs over delivered score logs.

Both jobs write each micro-batch into a folder named by its batch id with
overwrite semantics, so a batch replayed after a restart replaces its own
earlier output instead of adding to it; the checkpoint records which batches
are done.  Readers merge the batch folders (latest version wins).
"""
