WITH nights AS (
    SELECT CAST(listing_id AS BIGINT) AS listing_id, CAST(date AS DATE) AS night, _snapshot_date AS snapshot_date,
           bool_or(coalesce(available = 't', false)) AS is_open
    FROM calendar_days GROUP BY ALL
), scrapes AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS before
    FROM (SELECT DISTINCT snapshot_date FROM nights)
), places AS (
    -- One neighbourhood name per listing and scrape: that of its latest load.
    SELECT CAST(id AS BIGINT) AS listing_id, _snapshot_date AS snapshot_date,
           first(neighbourhood_cleansed ORDER BY _loaded_at DESC, md5(concat_ws(chr(1), coalesce(host_id, chr(2)), coalesce(name, chr(2)), coalesce(host_since, chr(2)), coalesce(neighbourhood_cleansed, chr(2)), coalesce(neighbourhood_group_cleansed, chr(2)), coalesce(latitude, chr(2)), coalesce(longitude, chr(2)), coalesce(property_type, chr(2)), coalesce(room_type, chr(2)), coalesce(accommodates, chr(2)), coalesce(bedrooms, chr(2)), coalesce(beds, chr(2)), coalesce(price, chr(2)), coalesce(minimum_nights, chr(2)), coalesce(maximum_nights, chr(2)), coalesce(availability_30, chr(2)), coalesce(availability_60, chr(2)), coalesce(availability_90, chr(2)), coalesce(availability_365, chr(2)), coalesce(number_of_reviews, chr(2)), coalesce(first_review, chr(2)), coalesce(last_review, chr(2)), coalesce(review_scores_rating, chr(2)), coalesce(instant_bookable, chr(2)), coalesce(license, chr(2))))) AS name
    FROM listing_snapshots GROUP BY ALL
)
SELECT b.snapshot_date, coalesce(c.barrio_id, '') AS barrio_id,
       count(*) AS noches,
       count(*) FILTER (WHERE a.is_open) AS abiertas,
       count(*) FILTER (WHERE a.is_open AND NOT b.is_open) AS cerradas,
       count(*) FILTER (WHERE NOT a.is_open AND b.is_open) AS reabiertas,
       CASE WHEN count(*) FILTER (WHERE a.is_open) > 0
            THEN 100.0 * count(*) FILTER (WHERE a.is_open AND NOT b.is_open) / count(*) FILTER (WHERE a.is_open) END AS pct_cerradas
FROM nights AS b
JOIN scrapes AS s ON s.snapshot_date = b.snapshot_date
JOIN nights AS a ON a.snapshot_date = s.before AND a.listing_id = b.listing_id AND a.night = b.night
LEFT JOIN places AS p ON p.listing_id = b.listing_id AND p.snapshot_date = b.snapshot_date
LEFT JOIN area_crosswalk AS c ON c.airbnb_neighbourhood = p.name
GROUP BY ALL
