"""Corpus operators for preparing language-model training data.

Text is tokenised, hashed and compared in Arrow batches inside tasks; Spark partitions,
shuffles and joins the work. Nothing here is imported by the rest of the library.
"""
