"""Basketball play-by-play ETL on Spark: from raw JSON to a validated star schema and reports."""

__version__ = "0.1.0"
