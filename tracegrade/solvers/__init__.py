"""Distributed solvers for the classifiers: data passes, shuffles and per-task computations.

Python workers import these modules, so none of them imports ``pyspark.ml``, which takes seconds to load.
"""
