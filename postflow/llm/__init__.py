"""Preparing text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the tables of a data folder. Everything that outlives a task is written
under ``spark.checkpoint.dir``, so jobs survive the loss of executors.
"""
