"""Spark jobs for a campaign that encourages new customers to place their first online order."""

__version__ = "0.1.0"
