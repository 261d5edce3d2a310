"""Full loads: from CSV files through bronze and silver to the published, exported star schema."""
