"""Operators that prepare text for language-model training.

Each module holds one operator of ``DataFrame -> DataFrame``; ``jobs`` holds
the whole-table jobs of ``(spark, root)``.  Nothing outside this package
imports it.
"""
