WITH checked AS (
    SELECT file_name, stat_id, _snapshot_date AS snapshot_date,
           CASE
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
)
SELECT file_name, stat_id, snapshot_date, rule FROM checked WHERE rule IS NOT NULL
