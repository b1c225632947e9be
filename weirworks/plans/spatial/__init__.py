"""Spatial join jobs for dams, rivers, reservoirs and basins."""
