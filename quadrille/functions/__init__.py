"""Column expressions over geometry, raster and pixel values."""
