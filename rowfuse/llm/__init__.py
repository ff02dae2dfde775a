"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface, and a query
function taking ``(spark, tables_dir)`` that applies it to the tables
``documents``, ``benchmark``, ``labels``, ``embeddings`` or ``conversations``.
"""
