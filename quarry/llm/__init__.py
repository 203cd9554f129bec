"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of texts; ``queries`` applies them to the tables
``documents``, ``pages`` and ``benchmark``.
"""
