"""Structured Streaming jobs over arriving line files.

Each job reads a landing folder of line files (``src, line_no, value``) with
the streaming file source, processes micro-batches through ``foreachBatch``,
and keeps its progress in a checkpoint folder, so a stop and restart neither
loses a file nor applies one twice. Stored results are versioned by batch id:
a batch replayed after a stop rewrites the same version from the same base.
"""
