"""Portfolio analytics on Spark: from a trade ledger and quote feeds to daily valuations."""

__version__ = "0.1.0"
