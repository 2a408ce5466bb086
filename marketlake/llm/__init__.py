"""Operators for preparing language-model training data, each over plain DataFrames."""
