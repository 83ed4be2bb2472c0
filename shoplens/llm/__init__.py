"""Preparing text corpora for language-model training: filters, deduplication, mixing, tokens, scoring.

Each module holds one operator on DataFrames; :mod:`shoplens.llm.queries` applies them
to a folder of tables (``documents``, ``embeddings``, ``pages``, ``labels``).
"""
