"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenisation and scoring.

Operators take DataFrames or Columns and read only the columns they specify, so extra input columns never collide with
internal ones. Null text is treated as empty. Each module ends with a job that takes ``(spark, data_dir)`` and applies
its operator to the ``documents`` table in the data directory.
"""
