"""A credit-risk datamart on Spark: from raw monthly feeds to feature and label stores."""

__version__ = "0.1.0"
