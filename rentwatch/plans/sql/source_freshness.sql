WITH newest AS (
    SELECT 'listing_snapshots' AS source, max(_loaded_at) AS newest_loaded_at, 100 AS warn, 130 AS err FROM listing_snapshots
    UNION ALL SELECT 'calendar_days' AS source, max(_loaded_at) AS newest_loaded_at, 100 AS warn, 130 AS err FROM calendar_days
    UNION ALL SELECT 'area_feature_files' AS source, max(_loaded_at) AS newest_loaded_at, 100 AS warn, 130 AS err FROM area_feature_files
    UNION ALL SELECT 'rent_cubes' AS source, max(_loaded_at) AS newest_loaded_at, 7 AS warn, 30 AS err FROM rent_cubes
    UNION ALL SELECT 'registry_files' AS source, max(modification_time) AS newest_loaded_at, 100 AS warn, 130 AS err FROM registry_files
    UNION ALL SELECT 'dwelling_counts' AS source, max(_loaded_at) AS newest_loaded_at, 200 AS warn, 400 AS err FROM dwelling_counts
), aged AS (
    SELECT source, newest_loaded_at,
           (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(newest_loaded_at)) / 86400000000.0 AS age_days,
           warn, err
    FROM newest
)
SELECT source, newest_loaded_at, age_days,
       CASE WHEN age_days > err THEN 'error' WHEN age_days > warn THEN 'warn' ELSE 'pass' END AS status
FROM aged
