"""Preparing text corpora for language-model training.

Each module holds one operation on a DataFrame and a ``*_report`` function
taking ``(spark, tables_dir)`` that applies it to a whole stored table.
"""
