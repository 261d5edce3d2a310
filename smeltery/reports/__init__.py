"""Reports built on the star schema and the cleansed order lines."""
