"""Readers and writers: CSV, shapefiles, GeoTIFF, GeoParquet and PNG."""
