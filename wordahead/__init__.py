"""Next-word training data and small sequence models, built with Spark DataFrames."""

__version__ = "0.1.0"
