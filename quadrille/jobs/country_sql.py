"""DuckDB reference queries for the expected results of the country-wide CSV jobs."""

_PARSED_CTE = r"""parsed AS (
    SELECT line_id, layer,
           [CASE WHEN regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(f AS DOUBLE)) THEN TRY_CAST(f AS DOUBLE) END
            FOR f IN string_split(line_text, ',')] AS n,
           -126.790180e0 AS west, 24.863836e0 AS south, -64.630926e0 AS east, 50e0 AS north
    FROM csv_lines)"""

_SHAPES_CTE = f"""{_PARSED_CTE},
shapes AS (
    SELECT *, list_min(xs) AS xmin, list_min(ys) AS ymin, list_max(xs) AS xmax, list_max(ys) AS ymax
    FROM (
        SELECT *, n[1:1] AS xs, n[2:2] AS ys FROM parsed
        WHERE layer = 'points' AND list_count(n[:2]) = 2
        UNION ALL
        SELECT *, n[1:4:2], n[2:4:2] FROM parsed
        WHERE layer = 'rectangles' AND list_count(n[:4]) = 4
        UNION ALL
        SELECT *, n[1:-1:2], n[2:-1:2] FROM parsed
        WHERE layer = 'polygons' AND list_count(n) = len(n) AND len(n) >= 8 AND len(n) % 2 = 0
          AND n[:2] = n[-2:]))"""


def _pixel_counts_cte(layer: str, width: int, height: int, on_map: str = ">=") -> str:
    def pixel_range_sql(low: str, high: str, span: str, num_pixels: int) -> str:
        first, last = (
            f"greatest(0, least({num_pixels - 1}, floor(({offset}) * {num_pixels} / ({span}))))::INTEGER"
            for offset in (low, high)
        )
        return f"unnest(generate_series({first}, {last}))::INTEGER"

    return f"""{layer}_pixels AS (
    SELECT px, py, count(*) AS weight
    FROM (
        SELECT px, {pixel_range_sql("north - ymax", "north - ymin", "north - south", height)} AS py
        FROM (
            SELECT *, {pixel_range_sql("xmin - west", "xmax - west", "east - west", width)} AS px
            FROM shapes
            WHERE layer = '{layer}' AND xmax {on_map} west AND east {on_map} xmin
              AND ymax {on_map} south AND north {on_map} ymin))
    GROUP BY px, py)"""


FLAGGED_POINTS = f"""
WITH {_PARSED_CTE}
SELECT line_id, n[1] + n[2] IS NOT NULL AS is_valid,
       CASE WHEN is_valid THEN n[1] END AS x, CASE WHEN is_valid THEN n[2] END AS y
FROM parsed
WHERE layer = 'points'
"""

SHAPES_ON_MAINLAND = f"""
WITH {_SHAPES_CTE}
SELECT line_id, layer, xmin, ymin, xmax, ymax
FROM shapes
WHERE xmin >= west AND xmax <= east AND ymin >= south AND ymax <= north
  AND xmax > west AND xmin < east AND ymax > south AND ymin < north
"""

RECTANGLE_HEAT = f"""
WITH {_SHAPES_CTE}, {_pixel_counts_cte("rectangles", 1000, 600)},
spread AS (
    SELECT px + unnest([-2, -1, 0, 1, 2]) AS px, py, weight * unnest([1, 4, 6, 4, 1]) AS weight
    FROM (SELECT px, py + unnest([-2, -1, 0, 1, 2]) AS py,
                 weight * unnest([1, 4, 6, 4, 1]) AS weight
          FROM rectangles_pixels)),
blurred AS (
    SELECT px, py, sum(weight)::BIGINT AS weight,
           floor(ln(1 + sum(weight)) / ln(1 + max(sum(weight)) OVER ()) * 510)::INTEGER AS level
    FROM spread
    WHERE px BETWEEN 0 AND 999 AND py BETWEEN 0 AND 599
    GROUP BY px, py)
SELECT px, py, weight, greatest(level - 255, 0) AS red, 255 - abs(level - 255) AS green,
       greatest(255 - level, 0) AS blue, 255 AS alpha
FROM blurred
"""

RECTANGLE_HEAT_BY_TILE = f"""
SELECT px // 250 AS tile_x, py // 150 AS tile_y, px % 250 AS local_x, py % 150 AS local_y,
       * EXCLUDE (px, py)
FROM ({RECTANGLE_HEAT})
"""

POINT_DENSITY = f"""
WITH {_SHAPES_CTE}, {_pixel_counts_cte("points", 256, 256, on_map=">")}
SELECT *, intensity AS red, 0 AS green, 0 AS blue, 255 AS alpha
FROM (SELECT *, max(weight) OVER () AS max_weight,
             (255 * weight // max_weight)::INTEGER AS intensity
      FROM points_pixels)
"""

POINTS_OVER_RECTANGLES = f"""
WITH {_SHAPES_CTE}, {_pixel_counts_cte("points", 1000, 600)}, {_pixel_counts_cte("rectangles", 1000, 600)},
opacities AS (
    SELECT px, py, coalesce(p.weight / max(p.weight) OVER (), 0) AS front,
           CASE WHEN r.weight > 0 THEN 0.5e0 * (1 - front) ELSE 0 END AS back
    FROM points_pixels p FULL JOIN rectangles_pixels r USING (px, py))
SELECT px, py, front / (front + back) AS red, 0e0 AS green, back / (front + back) AS blue,
       front + back AS alpha
FROM opacities
"""
