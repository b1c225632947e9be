"""Read, list and export feature layers with their geometries."""
