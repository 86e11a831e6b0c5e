SELECT codigo AS distrito_ine,
       _snapshot_date AS periodo,
       mun AS municipio_ine,
       CASE WHEN regexp_full_match(vivienda_turistica, '[0-9]+') THEN TRY_CAST(vivienda_turistica AS BIGINT) END AS viviendas_turisticas,
       CASE WHEN regexp_full_match(plazas, '[0-9]+') THEN TRY_CAST(plazas AS BIGINT) END AS plazas,
       CASE WHEN regexp_full_match(porcentaje_vivienda_turistica, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(porcentaje_vivienda_turistica AS DOUBLE) END AS pct_viviendas_turisticas,
       _loaded_at AS loaded_at
FROM dwelling_counts
WHERE codigo IS NOT NULL AND codigo <> ''
