"""Build a validated feature table from raw neighbourhood statistics, then train and promote a price-tier model."""
