"""Inner spatial joins between two layers of points, lines or polygons.

Both layers are shuffled once, partitioned by the cells of a grid fitted to them, and each cell
emits only the pairs it owns. A geometry is therefore shuffled once per cell rather than once per
match, no ``distinct`` is needed, and duplicate rows produce duplicate pairs. If one layer's
measured size is small, it is broadcast instead and the other is not shuffled at all. The few
geometries that are far larger than the rest are joined at a separate grid level.

Each layer is read once and converted to WKB and bounding boxes. Planning uses only the bounding
boxes; geometries are decoded in the task that matches them. A layer's ``geometry`` may already be
WKB. A :class:`quadrille.sources.geoparquet.StoredLayer` or a layer from
:func:`materialize_boxed_layer` is used without conversion. Two layers stored by the same
:class:`quadrille.operators.zoning.Zoning` also skip the shuffle. Layers known to have different
coordinate reference systems are rejected.

The result has every column of both layers except ``geometry``; copy that column under another
name to keep it. Column pruning is not pushed through the join, so select the columns you need
beforehand. Null and empty geometries never match.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quadrille.functions.crs import require_same_crs
from quadrille.functions.expressions import double, quoted
from quadrille.functions.predicates import get_predicate_relations
from quadrille.kernels.matching import BatchMatcher, JoinCondition, Matcher
from quadrille.kernels.topology import RELATIONS
from quadrille.operators.filters import with_boxed_wkb
from quadrille.plans.grid import (
    BOX_COLUMNS,
    CELL_COLUMNS,
    Grid,
    find_oversized_groups,
    salt_groups,
)
from quadrille.plans.limits import Limits, row_bytes_sql
from quadrille.plans.skew import (
    SLICE_COLUMNS,
    skew_join,
    broadcast_if_few_rows,
    lookup_join,
)
from quadrille.plans.stages import Batches, coalesce_batches, materialize
from quadrille.sources.boxed import BoxedLayer
from quadrille.sources.geoparquet import StoredLayer
from quadrille.sources.zoned import ZonedLayer

# Broadcasting is only worthwhile if it avoids shuffling a much larger layer.
_BROADCAST_RATIO = 32
_MIN_TASK_BYTES = 2 << 20
_MAX_TASK_BYTES = 128 << 20
_TASKS_PER_CORE = 3
# Above this growth factor, the extra shuffles to deduplicate geometries cost less than salting.
_MAX_SLICING_GROWTH = 2

Side = DataFrame | BoxedLayer


class PreparedLayer:
    """A layer that is read, partitioned by grid cell and cached once for reuse across joins.

    Pass it as the right side of any join in this module. The join always uses the cached cells,
    regardless of the size or skew of its left side. Call :meth:`release` once the results have
    been computed, or use it as a context manager.
    """

    def __init__(self, layer: Side):
        df = _tag_join_side(_materialize_if_needed(layer), is_left=False)
        grid = Grid.over(df)
        self.layer = layer
        self.oversized = None
        if oversized_split := grid.without_oversized(df):
            oversized_sql, grid = oversized_split
            self.oversized = df.where(oversized_sql)
            df = df.where(f"NOT {oversized_sql}")
        self.grid = grid.refined(df)
        self.tasks = estimate_task_count(df.sparkSession, self.grid.total_bytes)
        self.cells = _repartition_by_cell(self.grid.place(df), self.tasks).persist()

    def release(self) -> None:
        """Unpersist the cached cells. Unevaluated results stay valid but recompute the layer."""
        self.cells.unpersist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()


Layer = Side | PreparedLayer
NamedLayers = Mapping[str, Side]
NumberedJoins = Mapping[int, tuple[str, str | JoinCondition, str]]


def materialize_boxed_layer(layer: DataFrame) -> BoxedLayer:
    """Materialize a layer with its bounding boxes, for reuse on either side of multiple joins.

    Unlike a :class:`PreparedLayer`, it is not tied to a grid, so each join still fits its own.
    """
    return BoxedLayer(materialize(with_boxed_wkb(layer, "_box")))


def near(max_distance: float) -> JoinCondition:
    """Return a join condition that matches geometries at most ``max_distance`` apart."""
    if not 0 <= max_distance < math.inf:
        raise ValueError(
            f"the distance must be finite and not negative, not {max_distance}"
        )
    return JoinCondition(RELATIONS, float(max_distance))


def spatial_join(left: Side, right: Layer, predicate: str | JoinCondition) -> DataFrame:
    """Return the row pairs that satisfy "left ``predicate`` right", e.g. "left crosses right"."""
    return _run_join(left, right, predicate).drop("relation", "distance")


def relation_join(left: Side, right: Layer) -> DataFrame:
    """Return all intersecting row pairs, with the topological ``relation`` of left to right."""
    return _run_join(left, right, "intersects").drop("distance")


def distance_join(
    left: Side, right: Layer, max_distance: float, *, inclusive: bool = True
) -> DataFrame:
    """Return the row pairs within ``max_distance``, with their minimum planar ``distance``."""
    pairs = _run_join(left, right, near(max_distance)).drop("relation")
    return pairs if inclusive else pairs.where(F.col("distance") < max_distance)


def self_join(layer: Side, predicate: str | JoinCondition) -> DataFrame:
    """Join a layer with itself, reading and shuffling it once and testing each pair once.

    The result has every matching ordered pair, including rows that match themselves. It has the
    layer's columns prefixed with ``left_`` and ``right_``, plus ``relation`` and ``distance``.
    """
    left = with_prefix(layer, "left_")
    right = with_prefix(layer, "right_")
    return _SpatialJoin(left, right, _to_condition(predicate)).with_itself()


def count_matches(
    left: Side | NamedLayers,
    right: Layer | NamedLayers,
    predicate: str | JoinCondition | NumberedJoins,
) -> DataFrame:
    """Count matching pairs as ``matches``, grouped by the right layer's non-geometry columns.

    Pairs are counted in the task that finds them and are never materialized as rows. If both sides
    are the same DataFrame, it is read and shuffled once.

    Several joins can share one shuffle. Pass the same named layers as both sides, and the joins as
    in ``{1: ("roads", "crosses", "lakes"), 2: ("roads", near(5), "parks")}``. Their right layers
    must have the same columns. The counts are then also grouped by ``join_no``, so a join with
    no matches produces no rows.
    """
    if isinstance(predicate, Mapping):
        if left is not right:
            raise ValueError("numbered joins take the same named layers as both sides")
        counts = _CountJoinBatch(right, predicate).run()
    elif left is right:
        counts = _SpatialJoin(
            _select_columns(left), right, _to_condition(predicate), True
        ).with_itself()
    else:
        counts = _run_join(_select_columns(left), right, predicate, counting=True)
    total = F.coalesce(F.sum("matches"), F.lit(0)).alias("matches")
    return counts.groupBy(*map(quoted, counts.columns[:-1])).agg(total)


def list_matches(
    left: Side, right: Layer, predicate: str | JoinCondition, of: str
) -> DataFrame:
    """Like :func:`count_matches`, but also collect the sorted ``values`` of left column ``of``.

    Duplicate values are aggregated to counts before the shuffle and expanded in the final array.
    """
    pairs = spatial_join(
        _select_columns(left, F.col(of).alias("_value")), right, predicate
    )
    value_col, *keys = map(quoted, pairs.columns)
    counts_sql = f"sort_array(collect_list(struct({value_col}, _times)))"
    values_sql = f"flatten(transform({counts_sql}, v -> array_repeat(v.{value_col}, int(v._times))))"
    return (
        pairs.groupBy(value_col, *keys)
        .agg(F.count("*").alias("_times"))
        .groupBy(keys)
        .agg(F.expr(values_sql).alias("values"), F.sum("_times").alias("matches"))
    )


def spatial_join_by_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    predicate: str | JoinCondition,
    counting: bool = False,
) -> DataFrame:
    """Join two stored layers with WKB ``geometry`` on equal ``keys`` and a spatial predicate.

    Layers bucketed identically by those keys are not shuffled, except for groups that are too large
    for one task. Returns the pairs with their ``relation`` and ``distance`` or, if ``counting`` is
    set, the right rows with partial counts in ``matches``.
    """
    join = _SpatialJoin(left.drop(*keys), right, _to_condition(predicate), counting)
    sides = (
        side.selectExpr("*", f"{row_bytes_sql(side)} AS _bytes")
        for side in (left, right)
    )
    return join.in_buckets(*sides, keys)


def with_prefix[L: Side](layer: L, prefix: str) -> L:
    """Prefix all columns except ``geometry`` to avoid name collisions in a join."""
    names = _unwrap_layer(layer).drop("geometry").columns
    if isinstance(layer, BoxedLayer):
        return layer.select(
            *(F.col(quoted(name)).alias(prefix + name) for name in names)
        )
    return layer.withColumnsRenamed({name: prefix + name for name in names})


def _to_condition(predicate: str | JoinCondition) -> JoinCondition:
    return (
        JoinCondition(get_predicate_relations(predicate))
        if isinstance(predicate, str)
        else predicate
    )


def _run_join(
    left: Side, right: Layer, predicate: str | JoinCondition, counting: bool = False
) -> DataFrame:
    if isinstance(right, PreparedLayer):
        return _SpatialJoin(
            left, right.layer, _to_condition(predicate), counting
        ).with_prepared(right)
    return _SpatialJoin(left, right, _to_condition(predicate), counting).run()


@dataclass
class _SpatialJoin:
    """A single spatial join and its execution strategies."""

    left: Side
    right: Side
    condition: JoinCondition
    counting: bool = False

    def __post_init__(self) -> None:
        layers = _unwrap_layer(self.left), _unwrap_layer(self.right)
        require_same_crs(*layers)
        self.spark = layers[0].sparkSession
        self.limits = Limits.of(self.spark)
        fields = [
            [field for field in side.schema if field.name != "geometry"]
            for side in layers
        ]
        self.schema = StructType(fields[0] + fields[1]).toNullable()
        if self.counting:
            self.schema.add("matches", LongType())
        else:
            self.schema.add("relation", StringType()).add("distance", DoubleType())
        names = [name.lower() for name in self.schema.names]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(
                f"rename these columns before the join: {', '.join(duplicates)}"
            )
        columns = ([field.name for field in side] for side in fields)
        arrow_schema = to_arrow_schema(self.schema)
        self.matcher = Matcher(self.condition, self.counting, *columns, arrow_schema)

    def run(self) -> DataFrame:
        sides = self.left, self.right
        if self._shares_zones():
            return self._by_zones()
        if not any(isinstance(side, BoxedLayer) for side in sides):
            return self._by_size(
                materialize(self._together(*map(_with_bbox_and_size, sides)))
            )
        boxed = list(map(_materialize_if_needed, sides))
        return self._by_size(
            self._together(*boxed),
            self._together(*map(_get_planning_rows, sides, boxed)),
        )

    def with_prepared(self, right: PreparedLayer) -> DataFrame:
        left_df = _tag_join_side(
            _materialize_if_needed(self.left), True, self.condition.reach
        )
        result = self._in_prepared_cells(left_df, right)
        if right.oversized is None:
            return result
        return result.union(
            self._by_size(_union_sides(left_df, right.oversized), by_levels=False)
        )

    def with_itself(self) -> DataFrame:
        """Self-join using the right rows as both sides, unless one grid cannot hold them all."""
        if self._shares_zones():
            return self._by_zones()
        boxed = _materialize_if_needed(self.right)
        inputs = boxed, _get_planning_rows(self.right, boxed)
        df, planning_df = (
            _tag_join_side(side, True, self.condition.reach) for side in inputs
        )
        grid = Grid.over(planning_df)
        if (
            not grid.without_oversized(planning_df)
            and (grid := grid.refined(df)).overfull is None
        ):
            self.matcher = self.matcher._replace(one_layer=True)
            return self._by_grid(grid, df)
        renames = dict(zip(self.matcher.right_columns, self.matcher.left_columns))
        return self._by_size(
            *(self._together(s.withColumnsRenamed(renames), s) for s in inputs)
        )

    def in_buckets(
        self, left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Join bucketed rows on ``keys``, salting groups whose total ``_bytes`` is too large."""
        df = _union_sides(
            left.selectExpr("*", "true _left"), right.selectExpr("*", "false _left")
        )
        skewed_groups = materialize(find_oversized_groups(df, keys))
        if not (num_skewed := skewed_groups.count()):
            return self.match_groups(df.drop("_bytes"), keys)
        skewed_keys = broadcast_if_few_rows(skewed_groups.select(keys), num_skewed)
        regular, skewed = (
            df.drop("_bytes").join(skewed_keys, keys, how) for how in ("anti", "semi")
        )
        skewed_matches = self.match_groups(
            salt_groups(skewed, skewed_groups, keys), keys + SLICE_COLUMNS
        )
        return self.match_groups(regular, keys).union(skewed_matches)

    def match_groups(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Match rows within each group. Each group must fit in a single task."""
        return _match_groups(df, keys, self.matcher, self.schema)

    def _shares_zones(self) -> bool:
        is_zoned = isinstance(self.left, ZonedLayer)
        return is_zoned and self.left.shares_zones(self.right, self.condition.reach)

    def _by_zones(self) -> DataFrame:
        """Run a bucketed join by zone, joining geometries that span too many zones separately."""
        results = [
            self.in_buckets(self.left.members(), self.right.members(), CELL_COLUMNS)
        ]
        wide_left = self.left.part(wide=True)
        wide_right = self.right.part(wide=True)
        side_pairs = (wide_left, self.right), (self.left.part(wide=False), wide_right)
        for wide, sides in zip((wide_left, wide_right), side_pairs):
            if not wide.rows.isEmpty():
                results.append(
                    self._by_size(
                        self._together(*map(_with_bbox_and_size, sides)),
                        by_levels=False,
                    )
                )
        return reduce(DataFrame.union, results)

    def _in_prepared_cells(self, left_df: DataFrame, right: PreparedLayer) -> DataFrame:
        """Partition the left rows by the prepared grid and join them with its cached cells.

        If a cell exceeds the size limit, it is salted and its cached rows are replicated per salt.
        If the data is too large for the prepared task count, the cached cells are repartitioned.
        """
        left_cells = right.grid.place(left_df)
        combined = _union_sides(left_cells, right.cells)
        grid, total_bytes = right.grid.loaded_with(combined)
        if grid.overfull is not None or total_bytes > right.tasks * _MAX_TASK_BYTES:
            salted = grid.slice_overfull(combined)
            return self._match_cells(
                _repartition_by_cell(
                    salted, estimate_task_count(self.spark, total_bytes)
                )
            )
        return self._match_cells(
            _union_sides(_repartition_by_cell(left_cells, right.tasks), right.cells)
        )

    def _together(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return _union_sides(
            _tag_join_side(left, True, self.condition.reach),
            _tag_join_side(right, False),
        )

    def _by_size(
        self,
        df: DataFrame,
        planning_df: DataFrame | None = None,
        by_levels: bool = True,
    ) -> DataFrame:
        """Join ``df`` with a strategy chosen by size, using the cheaper ``planning_df`` if given."""
        planning_df = planning_df or df
        grid = Grid.over(planning_df)
        left_bytes = grid.plane["_left_bytes"]
        right_bytes = grid.plane["_right_bytes"]
        broadcast_threshold = min(
            self.limits.broadcast_bytes, grid.total_bytes / _BROADCAST_RATIO
        )
        if min(left_bytes, right_bytes) <= broadcast_threshold:
            candidates = (
                grid.in_overlap(df) if left_bytes and right_bytes else df.limit(0)
            )
            return self._by_broadcast(candidates, send_left=left_bytes < right_bytes)
        if by_levels and (oversized_split := grid.without_oversized(planning_df)):
            return self._by_levels(df, oversized_split[0])
        grid = grid.refined(df)
        if grid.sliced_bytes() > _MAX_SLICING_GROWTH * grid.total_bytes:
            return self._by_distinct_shapes(df)
        return self._by_grid(grid, df)

    def _by_levels(self, df: DataFrame, oversized_sql: str) -> DataFrame:
        """Join regular geometries on a fine grid, and each side's oversized ones separately.

        Each level is measured exactly, since the mean row size is a poor estimate for either.
        """
        return self._by_size(df.where(f"NOT {oversized_sql}")).union(
            self._large_levels(df, oversized_sql)
        )

    def _large_levels(self, df: DataFrame, oversized_sql: str) -> DataFrame:
        """Return the matches in which at least one geometry satisfies ``oversized_sql``."""
        filters = f"NOT _left OR {oversized_sql}", f"_left != ({oversized_sql})"
        results = (
            self._by_size(df.where(filter_sql), by_levels=False)
            for filter_sql in filters
        )
        return reduce(DataFrame.union, results)

    def _by_grid(self, grid: Grid, df: DataFrame) -> DataFrame:
        cells = grid.slice_overfull(grid.place(df))
        return self._match_cells(
            _repartition_by_cell(
                cells, estimate_task_count(self.spark, grid.total_bytes)
            )
        )

    def _by_distinct_shapes(self, df: DataFrame) -> DataFrame:
        """Join deduplicated geometries, then join the matches back to the original rows.

        No grid can separate duplicate geometries. If both layers have many in one location, salting
        would shuffle a quadratic amount of data even if none of them match.
        """
        (left_geoms, left_attrs), (right_geoms, right_attrs) = (
            _split_shapes_and_attributes(
                df.where("_left"), self.matcher.left_columns, "_left_shape"
            ),
            _split_shapes_and_attributes(
                df.where("NOT _left"), self.matcher.right_columns, "_right_shape"
            ),
        )
        keyed = left_geoms.select("_left_shape", "geometry"), right_geoms.select(
            "_right_shape", "geometry"
        )
        df = left_geoms.unionByName(right_geoms, allowMissingColumns=True)
        grid = Grid.over(df).refined(df)
        pairs = materialize(_SpatialJoin(*keyed, self.condition)._by_grid(grid, df))
        if self.counting:
            left_counts = materialize(left_attrs.groupBy("_left_shape").count())
            weighted = lookup_join(pairs, left_counts, ["_left_shape"])
            matched = weighted.groupBy("_right_shape").agg(
                F.sum("count").alias("matches")
            )
        else:
            matched = skew_join(pairs, left_attrs, ["_left_shape"])
        return skew_join(materialize(matched), right_attrs, ["_right_shape"]).to(
            self.schema
        )

    def _by_broadcast(self, df: DataFrame, send_left: bool) -> DataFrame:
        df = df.drop(*BOX_COLUMNS)
        is_build_side = F.col("_left") == send_left
        broadcast_table = self.spark.sparkContext.broadcast(
            _to_arrow(df.where(is_build_side))
        )
        matcher, columns = self.matcher, df.columns

        def match_partition(batches: Batches) -> Batches:
            build_side = matcher.side(broadcast_table.value, is_left=send_left)
            # Each chunk may decode the whole build side again, so scale the chunk size with it.
            for chunk in coalesce_batches(
                batches, build_side.shapes.nbytes // 2, pa.Table.from_batches
            ):
                stream_side = matcher.side(
                    chunk.rename_columns(columns), is_left=not send_left
                )
                yield from matcher.match(
                    *(
                        (build_side, stream_side)
                        if send_left
                        else (stream_side, build_side)
                    )
                )
                del chunk, stream_side

        return _rename_dotted_columns(df.where(~is_build_side)).mapInArrow(
            match_partition, self.schema
        )

    def _match_cells(self, cells: DataFrame) -> DataFrame:
        return self.match_groups(cells, _group_keys(cells))


class _CountJoinBatch:
    """A batch of numbered count joins that share one grid and one shuffle.

    Only oversized geometries and skewed cells are handled separately for each join.
    """

    def __init__(self, layers: NamedLayers, joins: NumberedJoins):
        left_names, _, right_names = zip(*joins.values())
        names = sorted({*left_names, *right_names})
        self.layers = [
            layers[n] if n in right_names else _select_columns(layers[n]) for n in names
        ]
        # With more than two layers, use finer cells and more tasks so neither grows in row count.
        self.shares = math.ceil(len(names) / 2)
        self.joins, self.places = {}, {}
        for join_no, (left, predicate, right) in joins.items():
            sides = _select_columns(layers[left]), layers[right]
            self.joins[join_no] = _SpatialJoin(
                *sides, _to_condition(predicate), counting=True
            )
            self.places[join_no] = names.index(left), names.index(right)
        first, *others = self.joins.values()
        if any(
            join.schema.simpleString() != first.schema.simpleString() for join in others
        ):
            raise ValueError(
                "the right layers of numbered joins must have the same columns"
            )
        self.spark = first.spark
        self.right_columns = first.matcher.right_columns
        self.schema = StructType([StructField("join_no", IntegerType()), *first.schema])

    def run(self) -> DataFrame:
        if len(self.joins) == 1:
            ((join_no, (left, right)),) = self.places.items()
            join = self.joins[join_no]
            return _with_join_number(
                join_no, join.with_itself() if left == right else join.run()
            )
        tagged = (
            _materialize_if_needed(layer).withColumn("_layer", F.lit(i))
            for i, layer in enumerate(self.layers)
        )
        max_distance = max(join.condition.reach for join in self.joins.values())
        df = _tag_join_side(reduce(_union_sides, tagged), True, max_distance)
        grid = Grid.over(df, finer_by=self.shares)
        results = []
        if oversized_split := grid.without_oversized(df):
            oversized_sql, grid = oversized_split
            for join_no, join in self.joins.items():
                counts = join._large_levels(self._sides(join_no, df), oversized_sql)
                results.append(_with_join_number(join_no, counts))
            df = df.where(f"NOT {oversized_sql}")
        return reduce(DataFrame.union, results + self._by_grid(grid.refined(df), df))

    def _by_grid(self, grid: Grid, df: DataFrame) -> list[DataFrame]:
        """Salt the skewed cells separately for each join, and share one shuffle for the rest.

        A join that is heavily skewed on both sides would grow quadratically, so it runs on its own.
        """
        cells = grid.place(df)
        if grid.overfull is None:
            return [self._in_shared_cells(cells, list(self.joins), grid.total_bytes)]
        skewed_keys = broadcast_if_few_rows(
            grid.overfull.select(CELL_COLUMNS), grid.overfull.count()
        )
        skewed = materialize(cells.join(skewed_keys, CELL_COLUMNS, "semi"))
        results = []
        batched_joins = []
        for join_no, join in self.joins.items():
            join_grid, skewed_bytes = grid.loaded_with(
                sides := self._sides(join_no, skewed)
            )
            if join_grid.sliced_bytes() > _MAX_SLICING_GROWTH * skewed_bytes:
                counts = join._by_size(self._sides(join_no, df))
            else:
                salted = _repartition_by_cell(
                    join_grid.slice_overfull(sides),
                    estimate_task_count(self.spark, skewed_bytes),
                )
                counts = join._match_cells(salted)
                batched_joins.append(join_no)
            results.append(_with_join_number(join_no, counts))
        regular = cells.join(skewed_keys, CELL_COLUMNS, "anti")
        return [
            *results,
            self._in_shared_cells(regular, batched_joins, grid.total_bytes),
        ]

    def _in_shared_cells(
        self, df: DataFrame, join_numbers: list[int], total_bytes: int
    ) -> DataFrame:
        conditions = {}
        for join_no in join_numbers:
            conditions.setdefault(self.places[join_no], {})[join_no] = self.joins[
                join_no
            ].condition
        matcher = BatchMatcher(
            conditions, self.right_columns, to_arrow_schema(self.schema)
        )
        filtered = df.where(
            F.col("_layer").isin([i for layer_pair in conditions for i in layer_pair])
        )
        num_partitions = self.shares * estimate_task_count(
            self.spark, total_bytes // self.shares
        )
        cells = _repartition_by_cell(filtered.drop("_left", "_bytes"), num_partitions)
        return _match_groups(cells, CELL_COLUMNS, matcher, self.schema)

    def _sides(self, join_no: int, df: DataFrame) -> DataFrame:
        """Return the rows of one join's two layers, with ``_left`` marking the join side."""
        left, right = (
            df.where(F.col("_layer") == i).drop("_layer") for i in self.places[join_no]
        )
        return _union_sides(
            left.drop(*self.right_columns), right.withColumn("_left", F.lit(False))
        )


def _with_join_number(join_no: int, counts: DataFrame) -> DataFrame:
    return counts.select(F.lit(join_no).alias("join_no"), "*")


def _match_groups(
    df: DataFrame, keys: list[str], matcher: Matcher | BatchMatcher, schema: StructType
) -> DataFrame:
    columns = df.columns

    def match_group(batches: Batches) -> Batches:
        yield from matcher.match_cell(
            pa.Table.from_batches(batches).rename_columns(columns)
        )

    return _rename_dotted_columns(df).groupBy(keys).applyInArrow(match_group, schema)


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _rename_dotted_columns(df: DataFrame) -> DataFrame:
    # mapInArrow and applyInArrow would parse a dot in a column name as struct field access.
    return df.withColumnsRenamed(
        {n: f"_c{i}" for i, n in enumerate(df.columns) if "." in n}
    )


def _to_arrow(df: DataFrame) -> pa.Table:
    # toArrow rejects a null struct whose fields are non-nullable.
    nullable_row = F.struct("*").cast(df.schema.toNullable()).alias("row")
    return df.select(nullable_row).select("row.*").toArrow()


def _split_shapes_and_attributes(
    df: DataFrame, attr_cols: list[str], key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct geometries and the attribute rows, linked by a geometry hash ``key``."""
    keyed = df.withColumn(key, F.unhex(F.sha2("geometry", 256)))
    geoms = keyed.select(
        key, "geometry", "_left", "_bytes", *BOX_COLUMNS
    ).dropDuplicates([key])
    return materialize(geoms), materialize(keyed.select(key, *map(quoted, attr_cols)))


def _unwrap_layer(side: Side) -> DataFrame:
    return side.rows.drop("_box") if isinstance(side, BoxedLayer) else side


def _select_columns(side: Side, *columns: Column) -> Side:
    is_boxed = isinstance(side, BoxedLayer)
    return side.select(*columns) if is_boxed else side.select(*columns, "geometry")


def _with_bbox_and_size(side: Side) -> DataFrame:
    boxed = side.rows if isinstance(side, BoxedLayer) else with_boxed_wkb(side, "_box")
    return boxed.selectExpr("*", f"{row_bytes_sql(boxed)} AS _bytes")


def _materialize_if_needed(side: Side) -> DataFrame:
    return (
        _with_bbox_and_size(side)
        if isinstance(side, BoxedLayer)
        else materialize(_with_bbox_and_size(side))
    )


def _get_planning_rows(side: Side, boxed: DataFrame) -> DataFrame:
    """Return ``boxed`` for planning. Large stored layers use the mean row size from file footers.

    A layer that might fit in one broadcast or cell is measured exactly, so those limits still hold.
    """
    if not isinstance(side, StoredLayer):
        return boxed
    stats = side.files.stats
    limits = Limits.of(boxed.sparkSession)
    avg_row_bytes = math.ceil(stats.byte_count / max(stats.row_count, 1))
    if avg_row_bytes * boxed.count() <= max(limits.broadcast_bytes, limits.cell_bytes):
        return boxed
    return boxed.withColumn("_bytes", F.lit(avg_row_bytes).cast("long"))


def _tag_join_side(boxed: DataFrame, is_left: bool, padding: float = 0.0) -> DataFrame:
    # With no padding, keep the bounds as plain field references to allow predicate pushdown.
    margins = (
        f" + {double(offset)}" if offset else ""
        for offset in (-padding, -padding, padding, padding)
    )
    bounds = (
        f"_box.{name[1:]}{margin} AS {name}"
        for name, margin in zip(BOX_COLUMNS, margins)
    )
    return boxed.selectExpr("* EXCEPT (_box)", f"{is_left} AS _left", *bounds)


def estimate_task_count(spark: SparkSession, total_bytes: int) -> int:
    """Choose a task count: a few per core to balance uneven cells, or more for large inputs."""
    cores = spark.sparkContext.defaultParallelism
    balanced_count = min(_TASKS_PER_CORE * cores, total_bytes // _MIN_TASK_BYTES)
    return max(cores, balanced_count, math.ceil(total_bytes / _MAX_TASK_BYTES))


def _group_keys(df: DataFrame) -> list[str]:
    return [name for name in CELL_COLUMNS + SLICE_COLUMNS if name in df.columns]


def _repartition_by_cell(df: DataFrame, num_partitions: int) -> DataFrame:
    # Exclude the cell size from the partition keys: it may be a constant, in which case Spark
    # would no longer recognise two layers as co-partitioned.
    keys = [name for name in _group_keys(df) if name != "_size"]
    return df.drop(*BOX_COLUMNS).repartition(num_partitions, *keys)
