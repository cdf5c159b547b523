"""Estimators and models that fit on DataFrames and compose in a ``pyspark.ml.Pipeline``."""
