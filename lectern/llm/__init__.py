"""Operators that prepare text for training language models, each over DataFrames of any size."""
