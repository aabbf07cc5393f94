"""Sales, inventory and manufacturing analytics on Spark DataFrames."""

__version__ = "0.1.0"
