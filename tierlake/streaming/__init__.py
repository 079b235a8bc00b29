"""Incremental versions of the batch jobs that maintain the tables in the lake's live zone.

Corrections can arrive years late, so the jobs use no watermarks and never drop late data.
"""
