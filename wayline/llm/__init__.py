"""Preparation of text corpora for language-model training.

Each module holds one operator over tables of documents, embeddings or pages. The rest
of the library does not depend on this subpackage.
"""
