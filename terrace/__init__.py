"""Terrace builds and monitors a medallion (bronze, silver, gold) warehouse with PySpark."""

__version__ = "0.1.0"
