"""Structured Streaming jobs over the landing directories.

Each ``start_*`` function takes a streaming DataFrame, e.g. from ``sources.tables.read_table_stream``, and a directory
for its output and checkpoint. By default a job processes all available data and stops; with ``every`` it keeps
running at that trigger interval. Restarting on the same directory resumes from the checkpoint without double counting.

Watermarks are not used, because revisions and duplicates can arrive months late and must still be handled. Per-row
state is stored in keyed tables, and each micro-batch reads only the buckets it touches. State that is bounded per
district and disease is kept in Spark's state store.
"""
