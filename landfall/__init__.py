"""Ingest, audit and merge change data capture (CDC) files with Apache Spark."""

__version__ = "0.1.0"
