"""Structured Streaming jobs over folders of arriving Parquet files.

Each job reads a file stream with a declared schema, keeps its progress in a
checkpoint folder and writes to a stored table, so a restarted job resumes
without losing or repeating rows. ``run_available`` processes what has
arrived and stops (``trigger(availableNow=True)``); the same builders run
continuously with a processing-time trigger.
"""
