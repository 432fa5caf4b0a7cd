"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame whose
heavy work runs in Arrow batches on the executors. `queries` applies them to a
folder of tables. Nothing else in the package imports this subpackage.
"""
