"""Test the census and volunteer map joins on full tables against JTS reference results."""

from collections import Counter, defaultdict

import pytest

from quadrille.jobs import census, custom_sql, numbered_joins, volunteer_map
from quadrille.operators.spatial_join import count_matches
from tests.support import brute_force, jts, tables
from tests.support.results import assert_same_rows, get_executed_plan, rows


@pytest.mark.parametrize(
    ("job", "sentence"),
    [
        (census.edges_intersect_landmarks, "edges intersects arealm"),
        (census.landmarks_touch_water, "arealm touches areawater"),
        (census.edges_cross_landmarks, "edges crosses arealm"),
        (census.edges_cross_edges, "edges crosses edges"),
        (census.edges_cross_water, "edges crosses areawater"),
        (census.water_overlaps_water, "areawater overlaps areawater"),
        (census.landmarks_overlap_landmarks, "arealm overlaps arealm"),
        (census.points_within_water, "pointlm within areawater"),
        (census.landmarks_near_points, "arealm near pointlm"),
        (census.water_near_points, "areawater near pointlm"),
        (census.edges_near_landmarks, "edges near arealm"),
        (volunteer_map.buildings_touch_roads, "building touches road"),
        (volunteer_map.areas_cross_roads, "area crosses road"),
        (volunteer_map.pois_within_areas, "poi within area"),
        (volunteer_map.buildings_overlap_areas, "building overlaps area"),
    ],
)
def test_join_jobs_match_jts_without_cartesian_join(spark, folder, job, sentence):
    result_df = job(spark, folder)
    assert_same_rows(
        result_df,
        [pair.ids for pair in jts.matching_pairs(spark, folder, *sentence.split())],
    )
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_numbered_join_counts(spark, folder):
    join_specs = """edges intersects arealm, areawater touches arealm, edges crosses arealm,
        edges crosses edges, edges crosses areawater, areawater overlaps areawater,
        arealm overlaps arealm, pointlm within areawater, edges near arealm, areawater near pointlm,
        building touches road, area crosses road, poi within area, building overlaps area"""
    joins = enumerate(map(str.split, join_specs.split(",")), start=1)
    expected = [
        (number, len(jts.matching_pairs(spark, folder, *join)))
        for number, join in joins
    ]
    assert_same_rows(numbered_joins.numbered_join_counts(spark, folder), expected)


def test_numbered_group_counts(spark, folder):
    join_specs = """edges intersects arealm, arealm touches areawater, edges crosses arealm,
        edges crosses edges, edges crosses areawater, areawater overlaps areawater,
        arealm overlaps arealm, pointlm within areawater, road touches building,
        road crosses area, poi within area, building overlaps area"""
    expected = [
        (
            number,
            len(
                {pair.right["id"] for pair in jts.matching_pairs(spark, folder, *join)}
            ),
        )
        for number, join in enumerate(map(str.split, join_specs.split(",")), start=1)
    ]
    assert_same_rows(numbered_joins.numbered_group_counts(spark, folder), expected)


def test_unknown_join_number_is_rejected_before_reading(spark):
    with pytest.raises(ValueError, match="from 1 to 14"):
        numbered_joins.numbered_join_counts(spark, "no such folder", numbers=[2, 15])


def test_custom_sql_reports_row_counts(spark, folder):
    row_counts = [
        len(jts.matching_pairs(spark, folder, "edges", "crosses", "arealm")),
        len(jts.matching_pairs(spark, folder, "areawater", "near", "pointlm")),
        len(
            {
                p.left["id"]
                for p in jts.matching_pairs(
                    spark, folder, "building", "touches", "road"
                )
            }
        ),
    ]
    expected = zip(custom_sql.EXAMPLE_STATEMENTS, row_counts)
    assert_same_rows(custom_sql.custom_spatial_sql(spark, folder), expected)


def test_shape_distances(spark, folder):
    expected = [
        (*p.ids, p.distance)
        for p in jts.pairs(spark, folder, "arealm", "areawater", 50)
    ]
    assert_same_rows(census.shape_distances(spark, folder), expected, tolerance=1e-9)


def test_landmark_water_relations(spark, folder):
    expected = [
        (*p.ids, p.relation) for p in jts.pairs(spark, folder, "arealm", "areawater")
    ]
    assert_same_rows(census.landmark_water_relations(spark, folder), expected)


def test_road_relations(spark, folder):
    pairs = jts.pairs(spark, folder, "road", "road")
    expected = {(*p.ids, p.relation) for p in pairs if p.ids[0] < p.ids[1]}
    assert_same_rows(volunteer_map.road_relations(spark, folder), expected)


def test_landmarks_contain_shapes(spark, folder):
    expected = [
        (pair.right["id"], name, pair.left["id"])
        for name in ("pointlm", "edges", "areawater")
        for pair in jts.matching_pairs(spark, folder, name, "within", "arealm")
    ]
    assert_same_rows(census.landmarks_contain_shapes(spark, folder), expected)


def test_edges_by_landmark(spark, folder):
    groups = defaultdict(list)
    for pair in jts.pairs(spark, folder, "edges", "arealm"):
        groups[pair.right["id"]].append(pair.left["id"])
    expected = [
        (landmark, sorted(edges), len(edges)) for landmark, edges in groups.items()
    ]
    assert_same_rows(census.edges_by_landmark(spark, folder), expected)


def test_water_crossings_by_county(spark, folder):
    ids_by_county = defaultdict(lambda: (set(), set(), set()))
    for edge in tables.layer(folder, "edges"):
        ids_by_county[edge["statefp"], edge["countyfp"]][0].add(edge["id"])
    for pair in jts.matching_pairs(spark, folder, "edges", "crosses", "areawater"):
        _, edge_ids, water_ids = ids_by_county[
            pair.left["statefp"], pair.left["countyfp"]
        ]
        edge_ids.add(pair.left["id"])
        water_ids.add(pair.right["id"])
    expected = [
        (*county, *map(len, id_sets)) for county, id_sets in ids_by_county.items()
    ]
    assert_same_rows(census.water_crossings_by_county(spark, folder), expected)


@pytest.mark.parametrize("cell_bytes", [30_000, 64 << 20])
def test_water_profile(spark, folder, set_limits, monkeypatch, cell_bytes):
    set_limits(cell_bytes=cell_bytes)
    plans = []

    def count_matches_spy(*args):
        plans.append(get_executed_plan(counts_df := count_matches(*args)))
        return counts_df

    monkeypatch.setattr(census, "count_matches", count_matches_spy)
    counts = [
        Counter(
            pair.right["id"]
            for pair in jts.matching_pairs(spark, folder, *join, "areawater")
        )
        for join in (("pointlm", "within"), ("edges", "crosses"), ("arealm", "touches"))
    ]
    water_ids = (row["id"] for row in tables.layer(folder, "areawater"))
    expected = [
        (water_id, *(count[water_id] for count in counts)) for water_id in water_ids
    ]
    assert_same_rows(census.water_profile(spark, folder), expected)
    assert ["InMemoryTableScan" in plan for plan in plans] == [True] * 3


def test_connected_waters(spark, folder):
    id_pairs = [pair.ids for pair in jts.pairs(spark, folder, "areawater", "areawater")]
    components = brute_force.components(
        {water_id for water_id, _ in id_pairs}, id_pairs
    )
    sizes = Counter(components.values())
    expected = [
        (water_id, label, sizes[label]) for water_id, label in components.items()
    ]
    assert_same_rows(census.connected_waters(spark, folder), expected)


def test_join_size_estimate(spark, folder):
    estimates = dict(rows(census.join_size_estimate(spark, folder)))
    assert set(estimates) == {"arealm", "areawater", "edges"}
    for right_layer, estimate in estimates.items():
        exact_count = len(jts.pairs(spark, folder, "edges", right_layer))
        assert abs(estimate - exact_count) <= 0.15 * exact_count + 20


def test_nearest_road(spark, folder):
    nearby_roads = {row["id"]: {} for row in tables.layer(folder, "poi")}
    for pair in jts.pairs(spark, folder, "poi", "road", 50):
        nearby_roads[pair.left["id"]][pair.right["id"]] = pair.distance
    actual = rows(volunteer_map.nearest_road(spark, folder))
    expected = [
        (poi_id, len(distances), min(distances.values(), default=None))
        for poi_id, distances in nearby_roads.items()
    ]
    assert_same_rows([row[:3] for row in actual], expected, tolerance=1e-9)
    for poi_id, _, distance, road_id in actual:
        assert nearby_roads[poi_id].get(road_id) == pytest.approx(distance, abs=1e-9)
