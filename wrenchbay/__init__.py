"""wrenchbay: analytics and batch maintenance for a chain of vehicle repair shops,
built on Spark DataFrames."""

__version__ = "0.1.0"
