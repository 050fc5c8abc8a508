"""Training-corpus operators: deduplication, decontamination, extraction, labelling and mixing of text.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to tables stored as Parquet.
"""
