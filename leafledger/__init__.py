"""Integrate manually entered collection spreadsheets into a normalized, audited store on Spark."""

__version__ = "0.1.0"
