"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames of documents or vectors; ``queries``
applies them to a folder of tables.
"""
