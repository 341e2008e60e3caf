"""Preparing text for language models: cleaning, de-duplication, scoring, tokens and packing.

Each module holds one operator on Spark DataFrames.  ``queries`` applies them to
the tables ``documents``, ``pages``, ``embeddings`` and ``labels``.
"""
