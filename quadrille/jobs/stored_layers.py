"""Jobs on census layers stored as GeoParquet.

Each layer is read from the ``stored_<name>`` input if provided. Otherwise it is first written to
``<name>`` under the job's ``output``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.jobs.inputs import CENSUS_LAYERS, Inputs, Source, output_path
from quadrille.operators.spatial_join import spatial_join
from quadrille.plans.stages import local_table
from quadrille.sources.geoparquet import LayerFiles, StoredLayer, write_layers

_STATS_SCHEMA = """layer string, row_count long, shape_count long,
    xmin double, ymin double, xmax double, ymax double"""


def stored_layer_stats(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the counts and extent of each stored census layer, reading only Parquet footers."""
    layer_stats = [
        files.stats
        for files in _get_stored_layers(spark, source, output, CENSUS_LAYERS)
    ]
    rows = (
        (name, stats.row_count, stats.shape_count, *(stats.extent or ()))
        for name, stats in zip(CENSUS_LAYERS, layer_stats)
    )
    return local_table(spark, rows, _STATS_SCHEMA)


def stored_edges_cross_water(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Find edges that cross water by joining the two stored layers without copying either."""
    edges, water = map(
        StoredLayer.of,
        _get_stored_layers(spark, source, output, ("edges", "areawater")),
    )
    id_col = F.col("id")
    join_sides = edges.select(id_col.alias("edge_id")), water.select(
        id_col.alias("water_id")
    )
    return spatial_join(*join_sides, "crosses")


def _get_stored_layers(
    spark: SparkSession, source: Source, output: str | None, names: Sequence[str]
) -> list[LayerFiles]:
    input_paths = source if isinstance(source, Mapping) else {}
    layer_dirs = {name: input_paths.get(f"stored_{name}") for name in names}
    if missing := [name for name in names if layer_dirs[name] is None]:
        inputs = Inputs.of(spark, source)
        root = output_path(spark, output, "census_layers")
        layer_dirs |= {name: f"{root}/{name}" for name in missing}
        write_layers(
            {layer_dirs[name]: inputs.joinable(name) for name in missing},
            overwrite=True,
        )
    return [LayerFiles(spark, str(layer_dir)) for layer_dir in layer_dirs.values()]
