"""Structured Streaming jobs.

Each job processes the data that has arrived since its last run, stops, and returns its output table. Rerun it with the
same ``warehouse`` to resume from its checkpoint. ``files_per_batch`` limits the number of input files per micro-batch.
"""
