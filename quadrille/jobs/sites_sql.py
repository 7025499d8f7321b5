"""DuckDB reference queries that reproduce the site jobs' results from the same tables."""

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

_POINTS_CTE = f"""marks AS (
    SELECT * FROM (
        SELECT point_id, TRY_CAST(x AS DOUBLE) AS x, TRY_CAST(y AS DOUBLE) AS y
        FROM site_points
        WHERE regexp_full_match(COLUMNS('^[xy]$'), {_NUMBER_PATTERN}))
    WHERE abs(COLUMNS('^[xy]$')) < 10000)"""

_BOXES_CTE = f"""plots AS (
    SELECT box_id, least(x1, x2) AS xmin, least(y1, y2) AS ymin,
           greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
    FROM (
        SELECT box_id, TRY_CAST(x1 AS DOUBLE) AS x1, TRY_CAST(y1 AS DOUBLE) AS y1,
               TRY_CAST(x2 AS DOUBLE) AS x2, TRY_CAST(y2 AS DOUBLE) AS y2
        FROM site_boxes
        WHERE regexp_full_match(COLUMNS('^[xy][12]$'), {_NUMBER_PATTERN}))
    WHERE abs(COLUMNS('^[xy][12]$')) < 10000)"""

POINTS_IN_WINDOW_BOXES = f"""
WITH {_POINTS_CTE}, {_BOXES_CTE}
SELECT box_id, point_id, xmin, ymin, xmax, ymax, x, y
FROM plots JOIN marks ON xmin < x AND x < xmax AND ymin < y AND y < ymax
WHERE xmin >= 1 AND xmax <= 501 AND ymin >= 101 AND ymax <= 601
"""

CLOSE_POINT_PAIRS = f"""
WITH {_POINTS_CTE}
SELECT a.point_id AS left_id, b.point_id AS right_id,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM marks a JOIN marks b ON b.x BETWEEN a.x - 3 AND a.x + 3
WHERE distance < 2
"""

BOUNDING_RING = f"""
WITH {_POINTS_CTE}
SELECT unnest([1, 2, 3, 4, 5]) AS vertex_no,
       unnest([min(x), min(x), max(x), max(x), min(x)]) AS x,
       unnest([min(y), max(y), max(y), min(y), min(y)]) AS y
FROM marks
HAVING count(*) > 0
"""

BOX_WINDOW_RELATIONS = f"""
WITH {_BOXES_CTE},
measured AS (
    SELECT box_id,
           greatest(xmin - 501, 1 - xmax) AS gap_x,
           greatest(ymin - 601, 101 - ymax) AS gap_y,
           xmin >= 1 AND xmax <= 501 AND ymin >= 101 AND ymax <= 601 AS is_within,
           xmin <= 1 AND xmax >= 501 AND ymin <= 101 AND ymax >= 601 AS is_containing
    FROM plots
    WHERE xmin < xmax AND ymin < ymax)
SELECT box_id,
       greatest(gap_x, gap_y) <= 0 AS is_intersecting,
       is_within,
       is_containing,
       greatest(gap_x, gap_y) = 0 AS is_touching,
       greatest(gap_x, gap_y) < 0 AND NOT is_within AND NOT is_containing AS is_overlapping,
       sqrt(greatest(gap_x, 0) * gap_x + greatest(gap_y, 0) * gap_y) + 0 AS distance,
       distance <= 1 AS is_near
FROM measured
"""
