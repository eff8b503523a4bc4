"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and a thin job of `(spark, folder)` that applies
it to the corpus tables `documents`, `benchmark`, `labels` and `conversations`.
"""
