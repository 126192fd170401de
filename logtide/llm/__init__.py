"""Text and embedding operators for preparing training data: scoring, near-duplicate
detection, decontamination, secret and personal-data handling, and source mixing.

Each module holds one operator with a general interface (DataFrames and columns in,
DataFrames or columns out) and one job function taking ``(spark, tables_root)``.
"""
