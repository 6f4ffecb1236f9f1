"""Structured Streaming versions of the landing-zone jobs.

Each job reads landed order records as a file stream with the declared
schema, keeps its progress in a checkpoint folder and writes through an
exactly-once sink: the file sink for appends, or ``foreachBatch`` with
idempotent merges, so a restart from the checkpoint neither loses nor
doubles a record.
"""
