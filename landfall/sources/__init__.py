"""Readers for landing zones and exported datasets, and the Parquet tables maintained by the jobs."""
