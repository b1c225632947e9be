"""Statistical models of dams, reaches and basins."""
