WITH staged AS (
    SELECT codigo AS distrito_ine, _snapshot_date AS periodo, mun AS municipio_ine,
           CASE WHEN regexp_full_match(vivienda_turistica, '[0-9]+') THEN TRY_CAST(vivienda_turistica AS BIGINT) END AS viviendas_turisticas,
           CASE WHEN regexp_full_match(plazas, '[0-9]+') THEN TRY_CAST(plazas AS BIGINT) END AS plazas,
           CASE WHEN regexp_full_match(porcentaje_vivienda_turistica, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(porcentaje_vivienda_turistica AS DOUBLE) END AS pct_viviendas_turisticas
    FROM dwelling_counts
    WHERE codigo IS NOT NULL AND codigo <> ''
), districts AS (SELECT DISTINCT codi_districte, distrito_id FROM area_crosswalk)
SELECT d.distrito_id, s.periodo, s.viviendas_turisticas, s.plazas, s.pct_viviendas_turisticas
FROM staged AS s
JOIN districts AS d
  ON d.codi_districte = coalesce(
       CASE WHEN regexp_full_match(substring(s.distrito_ine, 6, 2), '[0-9]+') THEN CAST(substring(s.distrito_ine, 6, 2) AS INTEGER) END, 0)
WHERE s.municipio_ine = '08019'
