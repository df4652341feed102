"""Analyses as functions from deduplicated DataFrames to a DataFrame."""
