"""DuckDB reference queries for pickup jobs expressible in plain SQL over the same tables."""

WEB_TILE_WEIGHTS = r"""
WITH pickups AS (
    SELECT TRY_CAST(lon AS DOUBLE) AS x, TRY_CAST(lat AS DOUBLE) AS y
    FROM trips
    WHERE regexp_full_match(COLUMNS('^(lon|lat)$'),
                            ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')),
pixels AS (
    SELECT zoom::INTEGER AS zoom,
           256 << zoom AS side,
           least(side - 1, floor((x + 180) / 360 * side))::INTEGER AS across,
           floor((1 - ln(tan(pi() / 4 + radians(y) / 2)) / pi()) / 2 * side)::INTEGER AS down
    FROM (SELECT *, unnest(range(6, 13)) AS zoom FROM pickups)
    WHERE x <> 0 AND y <> 0 AND abs(x) <= 180 AND abs(y) <= 85)
SELECT zoom, across // 256 AS tile_x, down // 256 AS tile_y, across % 256 AS px, down % 256 AS py,
       count(*) AS weight, max(count(*)) OVER (PARTITION BY zoom) AS max_weight
FROM pixels
GROUP BY zoom, across, down
"""
