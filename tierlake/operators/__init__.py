"""Generic operators for entity-by-period tables. They take column names and do not depend on the lake's tables."""
