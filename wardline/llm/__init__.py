"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or pages) and the
thin job that applies it to a folder of tables. The text-heavy ones run as
Arrow batches inside Spark tasks, on the byte-level helpers of ``words``.
"""
