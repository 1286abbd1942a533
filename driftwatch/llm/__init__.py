"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator working on DataFrames of documents, web pages
or conversations; ``jobs`` applies them to a folder of Parquet tables.
"""
