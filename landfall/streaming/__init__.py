"""Structured Streaming jobs.

Each job stores its output and checkpoint in one folder. ``start`` takes streaming DataFrames and returns
the running query; ``read`` returns the stored result at any time. Without ``every``, a query processes the
available input and stops; with a trigger interval such as ``"5 minutes"``, it keeps running.
Changes may arrive days late, so no job sets a watermark.
"""
