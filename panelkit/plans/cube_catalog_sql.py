"""DuckDB SQL queries for the cube catalog, modelled as dimension and member tables."""

# CTEs shared by the cube queries.
CATALOG_CTES = """
documents AS (
    SELECT *, CASE WHEN json_type(body, '$.id') = 'ARRAY' THEN body ->> '$.id[*]'
                   WHEN json_type(body, '$.dimension.id') = 'ARRAY' THEN body ->> '$.dimension.id[*]'
              END AS ids
    FROM (SELECT cube_id, table_kind,
                 CASE WHEN json_valid(document) AND regexp_matches(document, '^[[:space:]]*[{]')
                      THEN document END AS body
          FROM cube_documents)),
listed AS (
    SELECT cube_id, dim_id, dim_pos,
           body -> ('/dimension/' || replace(replace(dim_id, '~', '~0'), '/', '~1')) AS entry
    FROM (SELECT *, unnest(ids) AS dim_id, unnest(range(len(ids)))::INT AS dim_pos FROM documents)),
dimensions AS (
    SELECT *, CASE json_type(entry, '$.category.index')
        WHEN 'ARRAY' THEN CASE WHEN list_has_all(['VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'],
                                                 json_type(entry, '$.category.index[*]'))
                               THEN entry ->> '$.category.index[*]' END
        WHEN 'OBJECT' THEN CASE WHEN list_has_all(['UBIGINT', 'BIGINT'],
                                                  json_type(entry, '$.category.index.*'))
                                THEN [pair[2] FOR pair IN list_sort(list_zip(
                                    TRY_CAST(entry ->> '$.category.index.*' AS BIGINT[]),
                                    json_keys(entry, '$.category.index')))] END
        END AS codes
    FROM listed),
cubes AS (
    SELECT *, CASE WHEN body IS NULL THEN 'bad_json' WHEN ids IS NULL THEN 'no_ids'
        WHEN cube_id IN (SELECT cube_id FROM dimensions WHERE entry IS NULL) THEN 'no_dimension'
        WHEN cube_id IN (SELECT cube_id FROM dimensions WHERE codes IS NULL) THEN 'bad_index'
        END AS problem
    FROM documents),
members AS (
    SELECT cube_id, dim_id, dim_pos, code, pos, label
    FROM (SELECT *, unnest(codes) AS code, unnest(range(len(codes)))::INT AS pos FROM dimensions)
    LEFT JOIN (SELECT cube_id, dim_pos, unnest(json_keys(entry, '$.category.label')) AS code,
                      unnest(entry ->> '$.category.label.*') AS label FROM dimensions)
    USING (cube_id, dim_pos, code)
    WHERE cube_id IN (SELECT cube_id FROM cubes WHERE problem IS NULL)),
roles AS (
    SELECT cube_id,
           if('ContentsCode' IN ids, 'ContentsCode',
              [id FOR id IN ids IF lower(id) LIKE '%contents%'][1]) AS contents_dim,
           if('Region' IN ids, 'Region',
              [id FOR id IN ids IF lower(id) LIKE '%region%'][1]) AS region_dim,
           CASE WHEN table_kind <> 'cpi' THEN NULL WHEN 'Konsumgrp' IN ids THEN 'Konsumgrp'
                ELSE [id FOR id IN ids IF regexp_matches(lower(id), 'konsum|consum')][1]
           END AS consumption_dim,
           if('Tid' IN ids, ['Tid'], [id FOR id IN ids IF regexp_matches(lower(id),
              'tid|time|year|aar|år|month|maaned|måned|quarter|kvartal|week|uke|day|dato|date')])
               AS time_dims,
           contents_dim IS NOT NULL AND len(time_dims) > 0 AS usable
    FROM cubes WHERE problem IS NULL),
statuses AS (
    SELECT cube_id,
           CASE WHEN problem IS NOT NULL THEN problem WHEN contents_dim IS NULL THEN 'no_contents'
                WHEN NOT usable THEN 'no_time'
                WHEN cube_id IN (SELECT cube_id FROM dimensions WHERE codes = []) THEN 'no_members'
                ELSE 'ok' END AS status,
           if(problem IS NULL, len(ids)::INT, NULL) AS dimension_count,
           if(problem IS NULL, (SELECT count(*) FROM members m WHERE m.cube_id = cubes.cube_id), NULL)
               AS member_count
    FROM cubes LEFT JOIN roles USING (cube_id)),
totals AS (
    SELECT DISTINCT ON (cube_id, dim_pos) cube_id, dim_pos, dim_id, code, label,
           CASE WHEN worded IS NOT NULL THEN 'label' WHEN usual IS NOT NULL THEN 'code'
                ELSE 'first' END AS chosen_by
    FROM (SELECT *, list_position(['00', '0', 'TOT', 'TOTAL'], code) AS usual,
                 if(regexp_matches(lower(label), 'total|all|overall|whole country|veldmark|entire'),
                    pos, NULL) AS worded
          FROM members)
    ORDER BY worded NULLS LAST, usual NULLS LAST, pos),
regions AS (
    SELECT cube_id,
           (row_number() OVER (PARTITION BY cube_id ORDER BY list_position(
               [contains(lower(label), term) FOR term IN ['veldmark', 'whole country', 'ostervang',
                'brennhavn', 'tindheim', 'sundanger', 'kvelsø']], true) NULLS LAST, pos))::INT AS rank,
           dim_id, code, label, count(*) OVER (PARTITION BY cube_id) > 50 AS truncated
    FROM members JOIN roles USING (cube_id) WHERE dim_id = region_dim QUALIFY rank <= 50),
periods AS (
    SELECT cube_id, dim_pos, pos, dim_id, code,
           arg_min(code, pos) FILTER (code LIKE '1992%') OVER w AS start_code
    FROM members JOIN roles USING (cube_id) WHERE list_contains(time_dims, dim_id)
    WINDOW w AS (PARTITION BY cube_id, dim_pos)
    QUALIFY pos >= coalesce(min(pos) FILTER (code LIKE '1992%') OVER w, 0))"""

MEMBERS = f"WITH {CATALOG_CTES} SELECT * FROM members"
ROLES = f"WITH {CATALOG_CTES} SELECT * FROM roles"
DOCUMENT_CHECK = f"WITH {CATALOG_CTES} SELECT * FROM statuses"
TOTAL_MEMBERS = f"WITH {CATALOG_CTES} SELECT * FROM totals"
PREFERRED_REGIONS = f"WITH {CATALOG_CTES} SELECT * FROM regions"
PERIODS_FROM_START = f"WITH {CATALOG_CTES} SELECT * FROM periods"
