"""DataFrame transformations: joins, statistics, layout, rasters and maps."""
