"""Spark session utilities for shared storage, intermediate results and concurrent jobs."""
