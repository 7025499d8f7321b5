"""Colours as ``struct<red, green, blue, alpha>``, each channel an integer from 0 to 255."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.functions.expressions import ColumnOrName, as_column, make_struct

CHANNELS = ("red", "green", "blue", "alpha")
BLACK = (0, 0, 0, 255)
WHITE = (255, 255, 255, 255)

# RGB values of the colours that SQL statements can reference by name.
NAMED_COLORS = {
    "red": (255, 0, 0),
    "green": (0, 255, 0),
    "blue": (0, 0, 255),
    "yellow": (255, 255, 0),
    "magenta": (255, 0, 255),
    "cyan": (0, 255, 255),
    "white": (255, 255, 255),
}


def color(*channels: Column | float) -> Column:
    """Build a colour struct from red, green, blue and alpha values."""
    return make_struct(**dict(zip(CHANNELS, map(F.lit, channels), strict=True)))


def intensity(weight: ColumnOrName, max_weight: ColumnOrName) -> Column:
    """Scale a weight to the range 0 to 255, rounding down."""
    return F.floor(as_column(weight) * 255 / as_column(max_weight)).cast("int")


def color_ramp(
    level: Column, base: Sequence[int], channel: str, *, inverted: bool = False
) -> Column:
    """Return ``base`` with one channel set to ``level``, or to ``255 - level`` if inverted."""
    channels = dict(zip(CHANNELS, base)) | {channel: 255 - level if inverted else level}
    return color(*channels.values())


def heat(weight: ColumnOrName, max_weight: ColumnOrName) -> Column:
    """Map a weight to a blue-green-red gradient, log-scaled so outliers do not dominate."""
    level = F.floor(F.log1p(weight) / F.log1p(max_weight) * 510).cast("int")
    red = F.greatest(level - 255, F.lit(0))
    blue = F.greatest(255 - level, F.lit(0))
    return color(red, 255 - red - blue, blue, 255)
