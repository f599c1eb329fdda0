"""Sales analytics on Spark: from a raw order export to a ranked list of actions."""

__version__ = "0.1.0"
