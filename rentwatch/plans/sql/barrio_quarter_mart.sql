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
), raw AS (
    SELECT *,
           row_number() OVER (PARTITION BY CAST(id AS BIGINT), _snapshot_date ORDER BY _loaded_at DESC, md5(concat_ws(chr(1), coalesce(host_id, chr(2)), coalesce(name, chr(2)), coalesce(host_since, chr(2)), coalesce(neighbourhood_cleansed, chr(2)), coalesce(neighbourhood_group_cleansed, chr(2)), coalesce(latitude, chr(2)), coalesce(longitude, chr(2)), coalesce(property_type, chr(2)), coalesce(room_type, chr(2)), coalesce(accommodates, chr(2)), coalesce(bedrooms, chr(2)), coalesce(beds, chr(2)), coalesce(price, chr(2)), coalesce(minimum_nights, chr(2)), coalesce(maximum_nights, chr(2)), coalesce(availability_30, chr(2)), coalesce(availability_60, chr(2)), coalesce(availability_90, chr(2)), coalesce(availability_365, chr(2)), coalesce(number_of_reviews, chr(2)), coalesce(first_review, chr(2)), coalesce(last_review, chr(2)), coalesce(review_scores_rating, chr(2)), coalesce(instant_bookable, chr(2)), coalesce(license, chr(2))))) AS rn
    FROM listing_snapshots
), staged AS (
    SELECT CAST(id AS BIGINT) AS listing_id,
           _snapshot_date AS snapshot_date,
           CASE WHEN regexp_full_match(host_id, '[+-]?[0-9]+') THEN TRY_CAST(host_id AS BIGINT) END AS host_id,
           name,
           CASE WHEN regexp_full_match(host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(host_since AS DATE) END AS host_since,
           neighbourhood_cleansed AS neighbourhood,
           neighbourhood_group_cleansed AS neighbourhood_group,
           CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
           property_type,
           room_type,
           CASE WHEN regexp_full_match(accommodates, '[+-]?[0-9]+') THEN TRY_CAST(accommodates AS INTEGER) END AS accommodates,
           CASE WHEN regexp_full_match(minimum_nights, '[+-]?[0-9]+') THEN TRY_CAST(minimum_nights AS INTEGER) END AS minimum_nights,
           CASE WHEN regexp_full_match(availability_365, '[+-]?[0-9]+') THEN TRY_CAST(availability_365 AS INTEGER) END AS availability_365,
           TRY_CAST(NULLIF(regexp_replace(price, '[^0-9.]', '', 'g'), '') AS DECIMAL(18, 2)) AS price,
           license,
           _loaded_at AS loaded_at
    FROM raw
    WHERE rn = 1
)
, facts AS (
    SELECT s.*, coalesce(c.barrio_id, '') AS barrio_id
    FROM staged AS s LEFT JOIN area_crosswalk AS c ON s.neighbourhood = c.airbnb_neighbourhood
), kpis AS (
SELECT barrio_id,
       CAST(date_trunc('quarter', snapshot_date) AS DATE) AS quarter_start,
       count(DISTINCT listing_id) AS listings_activos,
       count(*) FILTER (WHERE room_type = 'Entire home/apt') * 1.0 / count(*) AS pct_alojamiento_entero,
       CAST(sum(price) AS DOUBLE) / count(price) AS precio_medio_noche
FROM facts
GROUP BY 1, 2
), rent_q AS (
SELECT territory_id AS barrio_id, period_start AS quarter_start,
       max(rent_value) FILTER (WHERE metric_name = 'rent_price_monthly') AS rent_price_monthly,
       max(rent_value) FILTER (WHERE metric_name = 'rent_price_per_m2') AS rent_price_per_m2
FROM staged_rent
WHERE territory_type = 'Barri' AND period_type = 'Trimestre'
GROUP BY territory_id, period_start
), spine AS (
    SELECT coalesce(k.barrio_id, r.barrio_id) AS barrio_id,
           coalesce(k.quarter_start, r.quarter_start) AS quarter_start,
           coalesce(k.listings_activos, 0) AS listings_activos,
           coalesce(k.pct_alojamiento_entero, 0.0) AS pct_alojamiento_entero,
           k.precio_medio_noche,
           r.rent_price_monthly,
           r.rent_price_per_m2
    FROM kpis AS k
    FULL OUTER JOIN rent_q AS r
      ON k.barrio_id IS NOT DISTINCT FROM r.barrio_id AND k.quarter_start IS NOT DISTINCT FROM r.quarter_start
)
SELECT barrio_id, quarter_start, listings_activos, pct_alojamiento_entero, precio_medio_noche,
       rent_price_monthly, rent_price_per_m2,
       listings_activos - lag(listings_activos, 1, 0) OVER (PARTITION BY barrio_id ORDER BY quarter_start ASC NULLS FIRST) AS var_listings_activos,
       pct_alojamiento_entero - lag(pct_alojamiento_entero, 1, 0.0) OVER (PARTITION BY barrio_id ORDER BY quarter_start ASC NULLS FIRST) AS var_pct_alojamiento_entero,
       precio_medio_noche - lag(precio_medio_noche) OVER (PARTITION BY barrio_id ORDER BY quarter_start ASC NULLS FIRST) AS var_precio_medio_noche,
       rent_price_monthly - lag(rent_price_monthly) OVER (PARTITION BY barrio_id ORDER BY quarter_start ASC NULLS FIRST) AS var_rent_price_monthly,
       rent_price_per_m2 - lag(rent_price_per_m2) OVER (PARTITION BY barrio_id ORDER BY quarter_start ASC NULLS FIRST) AS var_rent_price_per_m2
FROM spine
