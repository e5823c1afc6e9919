"""DuckDB SQL queries for cube slicing and cell validation, with cells unnested to one row per code."""

from panelkit.functions.parsing_sql import number
from panelkit.plans.cube_catalog_sql import CATALOG_CTES

_CTES = f"""{CATALOG_CTES},
cells AS MATERIALIZED (
    SELECT row_number() OVER () AS cell, cube_id, member_codes, {number("obs_value")} AS value,
           status, dimension_count
    FROM cube_cells LEFT JOIN statuses USING (cube_id)),
cell_codes AS (
    SELECT cell, cube_id, unnest(member_codes) AS code, unnest(range(len(member_codes))) AS dim_pos
    FROM cells)"""

DEFAULT_SLICES = f"""
WITH {_CTES},
selected AS (
    SELECT cube_id, dim_pos, code FROM members JOIN roles USING (cube_id)
    WHERE (NOT list_contains(time_dims, dim_id)
           OR (cube_id, dim_pos, code) IN (SELECT (cube_id, dim_pos, code) FROM periods))
      AND (dim_id IS DISTINCT FROM region_dim OR (cube_id, code) IN (SELECT (cube_id, code) FROM regions))
      AND (list_contains(time_dims || [contents_dim, region_dim], dim_id)
           OR (cube_id, dim_pos, code) IN (SELECT (cube_id, dim_pos, code) FROM totals)))
SELECT cube_id, member_codes, value
FROM cells ANTI JOIN (FROM cell_codes ANTI JOIN selected USING (cube_id, dim_pos, code)) USING (cell)
WHERE status = 'ok' AND len(member_codes) = dimension_count"""

REQUESTED_SLICES = f"""
WITH {_CTES},
asked AS (
    SELECT request_id, dim_pos, codes,
           coalesce([e.selection FOR e IN selections IF e.dim_id = dimensions.dim_id][-1], '*') AS text
    FROM cube_requests JOIN dimensions USING (cube_id)),
allowed AS (
    SELECT request_id, list(
        CASE WHEN text = '*' THEN codes
             WHEN text LIKE 'from(%)' THEN codes[coalesce(list_position(codes, text[6:-2]), 1):]
             ELSE list_intersect(codes, split(text, ',')) END ORDER BY dim_pos) AS choices
    FROM asked GROUP BY request_id)
SELECT request_id, cube_id, member_codes, value
FROM cube_requests LEFT JOIN allowed USING (request_id) JOIN cells USING (cube_id)
WHERE len(member_codes) = dimension_count
  AND len(list_filter(member_codes, lambda code, place: list_contains(choices[place], code)))
      = dimension_count"""

CELL_CHECK = f"""
WITH {_CTES}
SELECT cube_id, count(*) AS cells, count(*) FILTER (class = 1) AS no_metadata,
       count(*) FILTER (class = 2) AS wrong_length, count(*) FILTER (class = 3) AS unknown_code,
       count(*) FILTER (class = 4) AS valid,
       valid - count(DISTINCT member_codes) FILTER (class = 4) AS duplicate_cells,
       count(*) FILTER (class = 4 AND value IS NULL) AS missing_values
FROM (SELECT *, CASE WHEN dimension_count IS NULL THEN 1
                     WHEN len(member_codes) IS DISTINCT FROM dimension_count THEN 2
                     WHEN cell IN (SELECT cell FROM cell_codes
                                   ANTI JOIN members USING (cube_id, dim_pos, code)) THEN 3
                     ELSE 4 END AS class
      FROM cells)
GROUP BY cube_id"""

LABELLED_CELLS = f"""
WITH {_CTES}
SELECT cube_id, member_codes, coalesce(labels, member_codes) AS member_labels, value
FROM cells LEFT JOIN (
    SELECT cell, list(label ORDER BY dim_pos) AS labels
    FROM cell_codes LEFT JOIN (SELECT DISTINCT cube_id, dim_pos, code, label FROM members)
    USING (cube_id, dim_pos, code) GROUP BY cell) USING (cell)"""
