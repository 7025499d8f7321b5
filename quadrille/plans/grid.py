"""An adaptive grid: fine where geometries are dense, coarse where they are large or sparse.

It spatially partitions rows that have these columns:

``_left``
    whether the row comes from the left layer of the join
``_xmin``, ``_ymin``, ``_xmax``, ``_ymax``
    the bounding box used to find join candidates
``_bytes``
    the row size in bytes

A row is replicated to every cell that its bounding box intersects. Cell sizes are powers of two,
so each child cell has exactly one parent. Cells are kept large enough to limit replication, so
oversized geometries that would force a coarse grid on all other rows get a separate grid.
"""

from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.expressions import double
from quadrille.plans.limits import Limits
from quadrille.plans.skew import broadcast_if_few_rows, lookup_join, salt
from quadrille.plans.stages import local_table, materialize

BOX_COLUMNS = ["_xmin", "_ymin", "_xmax", "_ymax"]
CELL_COLUMNS = ["_size", "_column", "_row"]
_SPLIT_COLUMNS = ["_new_size", "_west", "_south", "_east", "_north"]
_SPLIT_TABLE = """level int, _size double, _column long, _row long,
    _new_size double, _west long, _south long, _east long, _north long"""
_LONGER_SIDE_SQL = "greatest(_xmax - _xmin, _ymax - _ymin)"
_LAYER_BYTES_SQL = [
    "coalesce(sum(IF(_left, _bytes, 0)), 0) AS _left_bytes",
    "coalesce(sum(IF(_left, 0, _bytes)), 0) AS _right_bytes",
]

_MAX_SPLITS = 5
# Splits target cells this many times smaller than the limit, since data is never uniform.
_HEADROOM = 128
# The root split goes finer, down to this many bytes per cell, until each core has this many cells.
_MIN_CELL_BYTES, _CELLS_PER_CORE = 128 << 10, 64
_SAMPLES_PER_FULL_CELL = 1000
# Oversized geometries are separated if they are at most this fraction of the rows and excluding
# them makes the cells at least this many times finer.
_OVERSIZED_SHARE, _LEVEL_RATIO = 0.1, 4


@dataclass(frozen=True)
class Grid:
    """A root split of the whole plane, followed by recursive splits of overfull cells."""

    plane: Row
    """Each layer's exact size in bytes, the intersection of their extents, and the root split."""

    splits: tuple[DataFrame, ...] = ()

    overfull: DataFrame | None = None
    """Cells that still exceed the size limit because their geometries overlap."""

    finer_by: int = 1
    """Factor by which the initial cells are narrower than data size alone would require."""

    @classmethod
    def over(cls, df: DataFrame, finer_by: int = 1) -> Self:
        """Build a uniform grid from the extent, data size and geometry sizes of ``df``."""
        target_cells = _CELLS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        return cls(
            _propose_splits(df, [], target_cells, finer_by).first(), finer_by=finer_by
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a grid from :meth:`as_table`. It supports :meth:`cover` but has no size stats."""
        counts = sorted(table.where("level > 0").groupBy("level").count().collect())
        splits = (
            broadcast_if_few_rows(table.where(f"level = {level}").drop("level"), n)
            for level, n in counts
        )
        return cls(table.where("level = 0").first(), tuple(splits))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per split with its ``level``. The root split is level 0."""
        root_split = (0, 0.0, 0, 0, *(self.plane[name] for name in _SPLIT_COLUMNS))
        child_splits = (
            split.select(F.lit(level), *CELL_COLUMNS, *_SPLIT_COLUMNS)
            for level, split in enumerate(self.splits, 1)
        )
        return reduce(
            DataFrame.union,
            child_splits,
            local_table(spark, [root_split], _SPLIT_TABLE),
        )

    @property
    def total_bytes(self) -> int:
        """Total size of the rows that the grid was built from."""
        return self.plane["_left_bytes"] + self.plane["_right_bytes"]

    def without_oversized(self, df: DataFrame) -> tuple[str, Self] | None:
        """Return a SQL predicate for oversized geometries and a finer grid for the rest of ``df``.

        Return None if the cell size is driven by data size or by typical geometries, not outliers.
        """
        if not self.plane["_has_large_shapes"]:
            return None
        cell_size = self.plane["_new_size"]
        oversized_sql = f"{_LONGER_SIDE_SQL} > {double(cell_size / _LEVEL_RATIO**2)}"
        finer_grid = self.over(df.where(f"NOT {oversized_sql}"), self.finer_by)
        has_few_outliers = (
            finer_grid.plane["_rows"] >= (1 - _OVERSIZED_SHARE) * self.plane["_rows"]
        )
        should_separate = (
            has_few_outliers
            and finer_grid.plane["_new_size"] * _LEVEL_RATIO <= cell_size
        )
        return (oversized_sql, finer_grid) if should_separate else None

    def in_overlap(self, df: DataFrame) -> DataFrame:
        """Filter to rows that intersect the other layer's extent.

        For a stored layer, predicate pushdown skips most other rows.
        """
        west, south, east, north = (
            double(self.plane[name] or 0) for name in BOX_COLUMNS
        )
        x_overlap_sql = f"_xmax >= {west} AND _xmin <= {east}"
        return df.where(f"{x_overlap_sql} AND _ymax >= {south} AND _ymin <= {north}")

    def refined(self, df: DataFrame) -> Self:
        """Split cells until none exceeds the size limit or further splitting does not help.

        Bytes per cell are estimated from sampled bounding boxes, so ``df`` is read at most once.
        """
        limit = Limits.of(df.sparkSession).cell_bytes
        if self.total_bytes <= limit:
            return self
        assigned_df = self.place(
            _sample_by_size(df, max(1, limit // _SAMPLES_PER_FULL_CELL))
        )
        splits, overfull = self.splits, None
        for depth in range(_MAX_SPLITS + 1):
            assigned_df = materialize(assigned_df)
            candidates_df = materialize(
                _propose_splits(_clip_to_cell(assigned_df), CELL_COLUMNS)
                .where(f"_left_bytes + _right_bytes > {limit}")
                .withColumn(
                    "_splits", F.expr(f"_new_size < _size AND {depth} < {_MAX_SPLITS}")
                )
            )
            split_counts = dict(candidates_df.groupBy("_splits").count().collect())
            if False in split_counts:
                unsplittable_df = _with_slice_counts(
                    candidates_df.where("NOT _splits"), limit // 2
                )
                overfull = (
                    unsplittable_df
                    if overfull is None
                    else overfull.union(unsplittable_df)
                )
            if True not in split_counts:
                break
            splits += (
                broadcast_if_few_rows(
                    _clamp_splits_to_parent(candidates_df.where("_splits")),
                    split_counts[True],
                ),
            )
            assigned_df = _assign_child_cells(
                assigned_df.join(splits[-1], CELL_COLUMNS), *_SPLIT_COLUMNS
            )
        return replace(self, splits=splits, overfull=overfull)

    def loaded_with(self, assigned_df: DataFrame) -> tuple[Self, int]:
        """Recompute overfull cells for ``assigned_df``; return the new grid and the total bytes."""
        limit = Limits.of(assigned_df.sparkSession).cell_bytes
        stats_df = materialize(
            assigned_df.groupBy(CELL_COLUMNS).agg(*map(F.expr, _LAYER_BYTES_SQL))
        )
        cell_bytes = F.col("_left_bytes") + F.col("_right_bytes")
        max_bytes, total_bytes = (
            size or 0
            for size in stats_df.agg(F.max(cell_bytes), F.sum(cell_bytes)).first()
        )
        overfull = _with_slice_counts(stats_df.where(cell_bytes > limit), limit // 2)
        return (
            replace(self, overfull=overfull if max_bytes > limit else None),
            total_bytes,
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every cell it intersects, adding CELL_COLUMNS.

        ``_starts_x`` and ``_starts_y`` flag whether the cell contains the bounding box's west and
        south edge. Rows entirely outside the other layer's extent are dropped.
        """
        return self.cover(self.in_overlap(df))

    def cover(self, df: DataFrame) -> DataFrame:
        """Like :meth:`place`, but assign rows outside the extent to the boundary cells."""
        assigned_df = df.selectExpr("*", "true AS _starts_x", "true AS _starts_y")
        assigned_df = _assign_child_cells(assigned_df, *self._first_split())
        fallback_cols = ["_size", "_column", "_row", "_column", "_row"]
        for split in self.splits:
            split_cols = {
                name: F.coalesce(name, fallback)
                for name, fallback in zip(_SPLIT_COLUMNS, fallback_cols)
            }
            assigned_df = assigned_df.join(split, CELL_COLUMNS, "left").withColumns(
                split_cols
            )
            assigned_df = _assign_child_cells(assigned_df, *_SPLIT_COLUMNS)
        return assigned_df

    def part_by_spread(
        self, df: DataFrame, max_cells: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that :meth:`cover` assigns to at most ``max_cells``, and the rest.

        ``df`` should be materialized. Exact cell counts are computed only for the distinct
        bounding boxes that the finer splits could push over the threshold.
        """
        spans = (
            f"double({last} - {first} + 1)"
            for first, last in _cell_ranges_sql(*self._first_split())
        )
        is_wide = F.expr(" * ".join(spans)) > max_cells
        if self.splits:
            min_cell_size = (
                self.as_table(df.sparkSession).agg(F.min("_new_size")).first()[0]
            )
            upper_bound = " * ".join(
                f"((_{axis}max - _{axis}min) / {double(min_cell_size)} + 2)"
                for axis in "xy"
            )
            candidates_df = df.where(
                ~is_wide & (F.expr(upper_bound) > max_cells)
            ).select(BOX_COLUMNS)
            cells_by_box = self.cover(candidates_df.distinct()).groupBy(BOX_COLUMNS)
            wide_boxes_df = cells_by_box.agg(F.count("*").alias("_cells")).where(
                F.col("_cells") > max_cells
            )
            df = lookup_join(df, materialize(wide_boxes_df), BOX_COLUMNS, "left")
            is_wide |= F.col("_cells").isNotNull()
        return df.where(~is_wide).drop("_cells"), df.where(is_wide).drop("_cells")

    def slice_overfull(self, assigned_df: DataFrame) -> DataFrame:
        """Salt both layers in each overfull cell, with one group per left/right slice pair."""
        if self.overfull is None:
            return assigned_df
        return salt_groups(assigned_df, self.overfull, CELL_COLUMNS)

    def sliced_bytes(self) -> float:
        """Return the total bytes in overfull cells after replication by :meth:`slice_overfull`."""
        total_bytes_sql = "sum(double(_left_bytes) * _right_slices + double(_right_bytes) * _left_slices)"
        return (
            0
            if self.overfull is None
            else self.overfull.selectExpr(total_bytes_sql).first()[0]
        )

    def _first_split(self) -> list[str]:
        cell_size, *bounds = (self.plane[name] or 0 for name in _SPLIT_COLUMNS)
        return [double(cell_size or 1), *(f"{bound}L" for bound in bounds)]


def find_oversized_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the groups that exceed the cell size limit, with their required slice counts."""
    limit = Limits.of(df.sparkSession).cell_bytes
    stats_df = df.groupBy(keys).agg(*map(F.expr, _LAYER_BYTES_SQL))
    oversized_df = stats_df.where(f"_left_bytes + _right_bytes > {limit}")
    return _with_slice_counts(oversized_df, limit // 2, keys)


def salt_groups(df: DataFrame, oversized_df: DataFrame, keys: list[str]) -> DataFrame:
    """Salt each row into one slice of its side and replicate it per slice of the other side."""
    slice_counts_df = oversized_df.select(*keys, "_left_slices", "_right_slices")
    own_slice_sql = "_salt % coalesce(IF(_left, _left_slices, _right_slices), 1)"
    other_slices_sql = (
        "sequence(0, coalesce(IF(_left, _right_slices, _left_slices), 1) - 1)"
    )
    return (
        df.withColumn("_salt", salt(df, 1 << 30))
        .join(
            broadcast_if_few_rows(slice_counts_df, slice_counts_df.count()),
            keys,
            "left",
        )
        .selectExpr("*", f"explode({other_slices_sql}) AS _other")
        .selectExpr(
            "* EXCEPT (_salt, _other, _left_slices, _right_slices)",
            f"IF(_left, {own_slice_sql}, _other) AS _left_slice",
            f"IF(_left, _other, {own_slice_sql}) AS _right_slice",
        )
    )


def _with_slice_counts(
    stats_df: DataFrame, slice_bytes: int, keys: list[str] = CELL_COLUMNS
) -> DataFrame:
    count_exprs = (
        f"greatest(1, ceil(_{side}_bytes / {slice_bytes})) AS _{side}_slices"
        for side in ("left", "right")
    )
    return stats_df.selectExpr(*keys, "_left_bytes", "_right_bytes", *count_exprs)


def _sample_by_size(df: DataFrame, bytes_per_sample: int) -> DataFrame:
    """Sample boxes in proportion to row size, weighting ``_bytes`` by inverse probability."""
    boxes_df = df.select(
        "_left", "_bytes", *BOX_COLUMNS, F.monotonically_increasing_id().alias("n")
    )
    sampled_df = boxes_df.where(
        salt(boxes_df, bytes_per_sample) < F.col("_bytes")
    ).drop("n")
    return sampled_df.withColumn(
        "_bytes", F.expr(f"greatest(_bytes, {bytes_per_sample})")
    )


def _propose_splits(
    df: DataFrame, cell_keys: list[str], target_cells: int = 1, finer_by: int = 1
) -> DataFrame:
    """Compute each cell's bytes, and the size and index range of its proposed child cells."""
    target_bytes = Limits.of(df.sparkSession).cell_bytes / _HEADROOM

    def extent_sql(bound: str) -> str:
        """Aggregate one bound. The root uses the layers' overlap, as rows outside are dropped."""
        combine_fn, agg_fn = (
            ("greatest", "min") if bound.endswith("min") else ("least", "max")
        )
        per_layer = ", ".join(
            f"{agg_fn}(IF({side}, {bound}, NULL))" for side in ("_left", "!_left")
        )
        return (
            f"{agg_fn}({bound}) AS {bound}"
            if cell_keys
            else f"{combine_fn}({per_layer}) AS {bound}"
        )

    agg_exprs = [
        *_LAYER_BYTES_SQL,
        "count(*) AS _rows",
        f"max({_LONGER_SIDE_SQL}) AS _longest",
        f"""greatest(1, sum(_bytes) / {double(target_bytes)},
                     least(sum(_bytes) / {_MIN_CELL_BYTES}, {target_cells})) AS _cells""",
        "sum(_bytes * (_xmax - _xmin + _ymax - _ymin)) / sum(_bytes) AS _mean_span",
        "sum(_bytes * (_xmax - _xmin) * (_ymax - _ymin)) / sum(_bytes) AS _mean_area",
        *map(extent_sql, BOX_COLUMNS),
    ]
    width = "greatest(_xmax - _xmin, 0)"
    height = "greatest(_ymax - _ymin, 0)"
    # Use no more cells than the data size requires, whether the extent is compact or elongated.
    target_size = f"greatest(sqrt({width} * {height} / _cells), greatest({width}, {height}) / _cells)"
    min_sizes = [
        f"{target_size} / {finer_by}",
        # A w x h box is replicated about (1 + w / size) * (1 + h / size) times. At this cell size,
        # replication doubles the data volume.
        "(_mean_span + sqrt(_mean_span * _mean_span + 4 * _mean_area)) / 2",
        # Cell indices must be exactly representable as doubles.
        f"greatest(abs(_xmin), abs(_ymin), abs(_xmax), abs(_ymax), 1e-100) / {2**40}",
    ]
    cell_size = f"power(2, least(1000, ceil(log2(greatest({', '.join(min_sizes)})))))"
    bound_exprs = (
        f"floor({bound} / _new_size) {name}"
        for bound, name in zip(BOX_COLUMNS, _SPLIT_COLUMNS[1:])
    )
    stats_df = df.groupBy(cell_keys).agg(*map(F.expr, agg_exprs))
    # Large geometries coarsen the grid either through replication or by enlarging the extent.
    has_large_shapes_sql = f"""_cells >= {_LEVEL_RATIO**2} AND (_new_size >= {_LEVEL_RATIO} * {target_size}
        OR 2 * _longest >= {_LONGER_SIDE_SQL}) AS _has_large_shapes"""
    return stats_df.selectExpr(
        "*", f"{cell_size} AS _new_size", *bound_exprs, has_large_shapes_sql
    )


def _clip_to_cell(assigned_df: DataFrame) -> DataFrame:
    """Clip each row's bounding box to its cell."""
    bound_exprs = (
        f"least(greatest({bound}, {index} * _size), ({index} + 1) * _size) AS {bound}"
        for bound, index in zip(BOX_COLUMNS, ["_column", "_row"] * 2)
    )
    return assigned_df.selectExpr(*CELL_COLUMNS, "_left", "_bytes", *bound_exprs)


def _clamp_splits_to_parent(splits_df: DataFrame) -> DataFrame:
    """Clamp each split to its parent cell, whose east and north edges are exclusive."""
    bound_exprs = (
        f"least({bound}, bigint(({index} + 1) * (_size / _new_size)) - 1) AS {bound}"
        for bound, index in zip(_SPLIT_COLUMNS[1:], ["_column", "_row"] * 2)
    )
    return splits_df.selectExpr(*CELL_COLUMNS, "_new_size", *bound_exprs)


def _cell_ranges_sql(
    cell_size: str, west: str, south: str, east: str, north: str
) -> list[list[str]]:
    """Build SQL for the inclusive column and row ranges that a box intersects within a split."""
    return [
        [
            f"least({high}, greatest({low}, floor(_{axis}{end} / {cell_size})))"
            for end in ("min", "max")
        ]
        for axis, low, high in (("x", west, east), ("y", south, north))
    ]


def _assign_child_cells(df: DataFrame, cell_size: str, *bounds: str) -> DataFrame:
    """Explode each row into a split's cells, clamping out-of-range boxes to the boundary cells."""
    df = df.drop(*CELL_COLUMNS)
    for axis, index, (first, last) in zip(
        "xy", ("_column", "_row"), _cell_ranges_sql(cell_size, *bounds)
    ):
        df = df.selectExpr(
            "*", f"posexplode(sequence({first}, {last})) AS (_{axis}, {index})"
        )
    return df.selectExpr(
        "* EXCEPT (_x, _y, _starts_x, _starts_y)",
        f"{cell_size} AS _size",
        "_starts_x AND _x = 0 AS _starts_x",
        "_starts_y AND _y = 0 AS _starts_y",
    ).drop(*_SPLIT_COLUMNS)
