"""Epidemic case, mobility and proximity analytics on Spark DataFrames."""

__version__ = "0.1.0"
