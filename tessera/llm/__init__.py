"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a job of the form
``job(spark, folder)`` that applies it to the stored tables.
"""
