"""DataFrame-to-DataFrame operators: purchases, grid cells, data quality, estimates and models."""
