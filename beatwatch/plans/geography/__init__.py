"""Geospatial crime analysis: hotspots, map grids, station areas and near repeats."""
