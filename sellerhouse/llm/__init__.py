"""Preparation of text corpora for language-model training.

Nothing else in the library depends on this package. Its operators require NumPy and PyArrow on the
executors. Those that produce token ids also require the ``tokenizers`` library.
"""
