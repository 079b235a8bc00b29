"""Batch jobs. Each reads only persisted upstream output, so it can be retried independently."""
