"""A Spark warehouse for a bike-rental service: ETL, reporting, data quality, streaming and ML."""

__version__ = "0.1.0"
