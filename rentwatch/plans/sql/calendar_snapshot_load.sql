SELECT CAST(listing_id AS BIGINT) AS listing_id,
       CAST(date AS DATE) AS calendar_date,
       _snapshot_date AS snapshot_date,
       available = 't' AS is_available,
       CASE WHEN regexp_full_match(minimum_nights, '[+-]?[0-9]+') THEN TRY_CAST(minimum_nights AS INTEGER) END AS minimum_nights,
       CASE WHEN regexp_full_match(maximum_nights, '[+-]?[0-9]+') THEN TRY_CAST(maximum_nights AS INTEGER) END AS maximum_nights,
       _loaded_at AS loaded_at
FROM calendar_days
