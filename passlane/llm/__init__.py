"""Operators that turn a crawled text corpus into language-model training data.

The package must be importable on the executors (install it there, or ship
it with ``--py-files``): its tasks keep tokenizers and word caches alive
between batches.
"""
