"""A credit-risk datamart on Spark that builds leakage-free training data from raw lending feeds."""

__version__ = "0.1.0"
