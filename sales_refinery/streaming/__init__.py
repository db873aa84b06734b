"""Structured Streaming jobs over landed files and the raw history.

Every job reads a file stream and handles each micro-batch in ``foreachBatch`` with batch
DataFrame operations. Outputs and state are written per batch id (``batch=N`` parts or
``v=N`` versions), each attempt in a new folder, and every batch reads only state written by
earlier batches. A batch that is replayed after a failure therefore recomputes the same
output, which supersedes the earlier attempt, and the stream's checkpoint guarantees each
batch is committed once: restarts neither lose nor double-count rows.
"""
