"""Relational and clustering operators: DataFrames in, DataFrames out."""
