WITH raw AS (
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
, per_host AS (
    SELECT snapshot_date, host_id, count(*) AS n
    FROM staged WHERE host_id IS NOT NULL
    GROUP BY snapshot_date, host_id
), share AS (
    SELECT snapshot_date,
           100.0 * sum(CASE WHEN n >= 10 THEN n ELSE 0 END) / sum(n) AS pct_hosts_grandes
    FROM per_host GROUP BY snapshot_date
)
SELECT d.snapshot_date, s.pct_hosts_grandes
FROM (SELECT DISTINCT snapshot_date FROM staged) AS d
LEFT JOIN share AS s USING (snapshot_date)
