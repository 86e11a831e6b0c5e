WITH RECURSIVE checked AS (
    SELECT *, CASE
             WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
                  OR NOT (json_exists(payload, '$.dims') AND json_exists(payload, '$.values')) THEN 'keys'
             WHEN json_type(payload, '$.dims') <> 'ARRAY' OR json_array_length(payload, '$.dims') < 2 THEN 'dims'
             WHEN json_extract_string(payload, '$.dims[0].id') IS DISTINCT FROM 'dim0'
                  OR json_extract_string(payload, '$.dims[1].id') IS DISTINCT FROM 'dim1' THEN 'dim_ids'
             WHEN json_type(payload, '$.values') <> 'ARRAY'
                  OR (json_array_length(payload, '$.values') > 0 AND (coalesce(json_type(payload, '$.values[0]'), '') <> 'OBJECT' OR NOT (json_exists(payload, '$.values[0].dim0') AND json_exists(payload, '$.values[0].dim1') AND json_exists(payload, '$.values[0].value'))))
                  OR (json_array_length(payload, '$.values') > 1 AND (coalesce(json_type(payload, '$.values[1]'), '') <> 'OBJECT' OR NOT (json_exists(payload, '$.values[1].dim0') AND json_exists(payload, '$.values[1].dim1') AND json_exists(payload, '$.values[1].value'))))
                  OR (json_array_length(payload, '$.values') > 2 AND (coalesce(json_type(payload, '$.values[2]'), '') <> 'OBJECT' OR NOT (json_exists(payload, '$.values[2].dim0') AND json_exists(payload, '$.values[2].dim1') AND json_exists(payload, '$.values[2].value'))))
                  OR (json_array_length(payload, '$.values') > 3 AND (coalesce(json_type(payload, '$.values[3]'), '') <> 'OBJECT' OR NOT (json_exists(payload, '$.values[3].dim0') AND json_exists(payload, '$.values[3].dim1') AND json_exists(payload, '$.values[3].value'))))
                  OR (json_array_length(payload, '$.values') > 4 AND (coalesce(json_type(payload, '$.values[4]'), '') <> 'OBJECT' OR NOT (json_exists(payload, '$.values[4].dim0') AND json_exists(payload, '$.values[4].dim1') AND json_exists(payload, '$.values[4].value')))) THEN 'cells'
           END AS rule
    FROM rent_cubes
), good AS (
    SELECT * FROM checked WHERE rule IS NULL
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stat_id, _snapshot_date ORDER BY _loaded_at DESC, file_name DESC) AS rn
        FROM good
    ) WHERE rn = 1
), walk(file_name, dim, node, path) AS (
    SELECT g.file_name, d.dim,
           json_extract(g.payload, '$.dims[' || d.dim || '].values[' || r.i || ']'), [r.i]
    FROM latest AS g, (VALUES (0), (1)) AS d(dim),
         range(coalesce(json_array_length(g.payload, '$.dims[' || d.dim || '].values'), 0)::BIGINT) AS r(i)
    UNION ALL
    SELECT w.file_name, w.dim, json_extract(w.node, '$.values[' || c.i || ']'), list_append(w.path, c.i)
    FROM walk AS w, range(coalesce(json_array_length(w.node, '$.values'), 0)::BIGINT) AS c(i)
), idx AS (
    SELECT file_name, dim, json_extract_string(node, '$.id') AS node_id,
           arg_max(struct_pack(t := json_extract_string(node, '$.type'), l := json_extract_string(node, '$.label')), path) AS n
    FROM walk
    WHERE json_extract_string(node, '$.id') IS NOT NULL
    GROUP BY file_name, dim, json_extract_string(node, '$.id')
), cells AS (
    SELECT file_name, stat_id, _snapshot_date AS snapshot_date, _loaded_at AS loaded_at,
           unnest(json_extract(payload, '$.values[*]')) AS cell
    FROM latest
), rent_rows AS (
    SELECT c.stat_id,
           json_extract_string(c.cell, '$.dim0') AS period_id,
           p.n.t AS period_type,
           json_extract_string(c.cell, '$.dim1') AS territory_id,
           t.n.t AS territory_type,
           t.n.l AS territory_label,
           json_extract_string(c.cell, '$.value') AS value,
           c.snapshot_date, c.loaded_at
    FROM cells AS c
    LEFT JOIN idx AS p ON p.file_name = c.file_name AND p.dim = 0 AND p.node_id = json_extract_string(c.cell, '$.dim0')
    LEFT JOIN idx AS t ON t.file_name = c.file_name AND t.dim = 1 AND t.node_id = json_extract_string(c.cell, '$.dim1')
), staged_rent AS (
    SELECT stat_id,
           CASE stat_id WHEN 'b37xv8wcjh' THEN 'rent_price_monthly' WHEN '5ibudgqbrb' THEN 'rent_price_per_m2' ELSE stat_id END AS metric_name,
           period_id, period_type,
           CAST(try_strptime(split_part(period_id, '_', 3), '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS period_start,
           territory_id, territory_type, territory_label,
           TRY_CAST(value AS DOUBLE) AS rent_value,
           snapshot_date, loaded_at
    FROM rent_rows
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM rent_rows)
), rent_q AS (
SELECT territory_id AS barrio_id, period_start AS quarter_start,
       max(rent_value) FILTER (WHERE metric_name = 'rent_price_monthly') AS rent_price_monthly,
       max(rent_value) FILTER (WHERE metric_name = 'rent_price_per_m2') AS rent_price_per_m2
FROM staged_rent
WHERE territory_type = 'Barri' AND period_type = 'Trimestre'
GROUP BY territory_id, period_start
), rows AS (
    SELECT * FROM rent_q WHERE rent_price_per_m2 IS NOT NULL
), per_barrio AS (
    SELECT barrio_id,
           max(rent_price_per_m2) FILTER (WHERE quarter_start = DATE '2022-01-01') AS v0,
           max(rent_price_per_m2) FILTER (WHERE quarter_start = DATE '2024-01-01') AS v1,
           max(rent_price_per_m2) FILTER (WHERE quarter_start = DATE '2026-01-01') AS v2
    FROM rows GROUP BY barrio_id
), city_mean AS (
    SELECT quarter_start, avg(rent_price_per_m2) AS m FROM rows GROUP BY quarter_start
), city AS (
    SELECT max(m) FILTER (WHERE quarter_start = DATE '2022-01-01') AS v0,
           max(m) FILTER (WHERE quarter_start = DATE '2024-01-01') AS v1,
           max(m) FILTER (WHERE quarter_start = DATE '2026-01-01') AS v2
    FROM city_mean
), growth AS (
    SELECT 'barrio' AS scope, b.barrio_id, c.barrio_label, b.v2 AS eur_m2,
           CASE WHEN b.v0 IS NULL OR b.v1 IS NULL OR b.v0 = 0 OR b.v1 = 0 THEN NULL ELSE (pow(b.v1 / b.v0, 0.5) - 1) * 100 END AS crec_22_24, CASE WHEN b.v1 IS NULL OR b.v2 IS NULL OR b.v1 = 0 OR b.v2 = 0 THEN NULL ELSE (pow(b.v2 / b.v1, 0.5) - 1) * 100 END AS crec_24_26
    FROM per_barrio AS b LEFT JOIN area_crosswalk AS c USING (barrio_id)
    WHERE b.v2 IS NOT NULL AND (CASE WHEN b.v0 IS NULL OR b.v1 IS NULL OR b.v0 = 0 OR b.v1 = 0 THEN NULL ELSE (pow(b.v1 / b.v0, 0.5) - 1) * 100 END) IS NOT NULL AND (CASE WHEN b.v1 IS NULL OR b.v2 IS NULL OR b.v1 = 0 OR b.v2 = 0 THEN NULL ELSE (pow(b.v2 / b.v1, 0.5) - 1) * 100 END) IS NOT NULL
    UNION ALL
    SELECT 'ciudad', NULL, NULL, v2, CASE WHEN v0 IS NULL OR v1 IS NULL OR v0 = 0 OR v1 = 0 THEN NULL ELSE (pow(v1 / v0, 0.5) - 1) * 100 END, CASE WHEN v1 IS NULL OR v2 IS NULL OR v1 = 0 OR v2 = 0 THEN NULL ELSE (pow(v2 / v1, 0.5) - 1) * 100 END FROM city
)
SELECT * FROM growth
