"""The run log and the model registry, kept as append-only tables and read with ordinary queries."""
