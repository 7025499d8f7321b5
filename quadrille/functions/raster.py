"""Schema, accessors and row-wise operations for raster columns.

A raster is stored as one row per tile. Each tile holds the full raster's size and geotransform::

    x = ulx + column * scale_x + row * skew_x
    y = uly + column * skew_y + row * scale_y

A tile's cells are stored per band in row-major order from the top, with null for NoData.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from quadrille.functions.expressions import ColumnOrName, apply_sql_expr, as_column

GEOTRANSFORM_FIELDS = ("ulx", "uly", "scale_x", "scale_y", "skew_x", "skew_y")
TILE_WINDOW = ("col_off", "row_off", "tile_width", "tile_height")
BAND = (
    StructType()
    .add("cell_type", StringType())
    .add("nodata", DoubleType())
    .add("cells", ArrayType(DoubleType()))
)
RASTER = StructType(
    [StructField(name, DoubleType()) for name in GEOTRANSFORM_FIELDS]
    + [
        StructField(name, IntegerType())
        for name in ("width", "height", "srid", *TILE_WINDOW)
    ]
    + [StructField("bands", ArrayType(BAND))]
)

SIZE_MISMATCH_MESSAGE = "cannot add a band from a raster of another size"

METADATA_SQL = """IF(raster IS NULL, NULL, array(
    raster.ulx, raster.uly, raster.width, raster.height, raster.scale_x, raster.scale_y,
    raster.skew_x, raster.skew_y, raster.srid, size(raster.bands)))"""

# Adding zero normalizes -0.0, which would otherwise be formatted with a minus sign.
GEOREFERENCE_SQL = r"""IF(raster IS NULL, NULL, format_string(
    '%.6f\n%.6f\n%.6f\n%.6f\n%.6f\n%.6f',
    raster.scale_x, raster.skew_y + 0, raster.skew_x + 0, raster.scale_y,
    raster.ulx, raster.uly))"""


def metadata(raster: ColumnOrName) -> Column:
    """Return ``[ulx, uly, width, height, scale_x, scale_y, skew_x, skew_y, srid, num_bands]``."""
    return apply_sql_expr(METADATA_SQL, raster=raster)


def georeference(raster: ColumnOrName) -> Column:
    """Format the geotransform as six lines: scale_x, skew_y, skew_x, scale_y, ulx and uly."""
    return apply_sql_expr(GEOREFERENCE_SQL, raster=raster)


def num_bands(raster: ColumnOrName) -> Column:
    """Return the number of bands."""
    return F.array_size(as_column(raster)["bands"])


def add_band(raster: ColumnOrName, source: ColumnOrName, band_no: int = 1) -> Column:
    """Append band ``band_no`` (1-based) of ``source``. Raster size and tile window must match."""
    raster, source = as_column(raster), as_column(source)
    raster_layout, source_layout = (
        F.array(*(tile[name] for name in ("width", "height", *TILE_WINDOW)))
        for tile in (raster, source)
    )
    bands = F.array_append(raster["bands"], F.element_at(source["bands"], band_no))
    return (
        F.when(raster.isNull() | source.isNull(), None)
        .when(raster_layout == source_layout, raster.withField("bands", bands))
        .otherwise(F.raise_error(SIZE_MISMATCH_MESSAGE))
    )


def world_position(
    raster: ColumnOrName, column: Column, row: Column
) -> tuple[Column, Column]:
    """Convert a fractional column and row to world x and y.

    Column 0, row 0 is the raster's upper-left corner.
    """
    r = as_column(raster)
    x = r.ulx + column * r.scale_x + row * r.skew_x
    return x, r.uly + column * r.skew_y + row * r.scale_y


def grid_position(raster: ColumnOrName, x: Column, y: Column) -> tuple[Column, Column]:
    """Convert world x and y to a fractional column and row.

    The inverse of :func:`world_position`. Returns null if the geotransform is not invertible.
    """
    r = as_column(raster)
    dx, dy = x - r.ulx, y - r.uly
    determinant = r.scale_x * r.scale_y - r.skew_x * r.skew_y
    is_axis_aligned = (r.skew_x == 0) & (r.skew_y == 0)
    column = F.try_divide(dx * r.scale_y - dy * r.skew_x, determinant)
    row = F.try_divide(dy * r.scale_x - dx * r.skew_y, determinant)
    return (
        F.when(is_axis_aligned, F.try_divide(dx, r.scale_x)).otherwise(column),
        F.when(is_axis_aligned, F.try_divide(dy, r.scale_y)).otherwise(row),
    )
