"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
conversations: near and exact duplicates, repeated passages, quality
outliers, language identification, token counts, source mixing, packing,
chat formatting and web archives.  ``queries`` applies them to a folder of
Parquet tables.  Nothing else in the library imports this package.
"""
