WITH raw AS (
    SELECT *,
           row_number() OVER (PARTITION BY CAST(id AS BIGINT), _snapshot_date ORDER BY _loaded_at DESC, md5(concat_ws(chr(1), coalesce(host_id, chr(2)), coalesce(name, chr(2)), coalesce(host_since, chr(2)), coalesce(neighbourhood_cleansed, chr(2)), coalesce(neighbourhood_group_cleansed, chr(2)), coalesce(latitude, chr(2)), coalesce(longitude, chr(2)), coalesce(property_type, chr(2)), coalesce(room_type, chr(2)), coalesce(accommodates, chr(2)), coalesce(bedrooms, chr(2)), coalesce(beds, chr(2)), coalesce(price, chr(2)), coalesce(minimum_nights, chr(2)), coalesce(maximum_nights, chr(2)), coalesce(availability_30, chr(2)), coalesce(availability_60, chr(2)), coalesce(availability_90, chr(2)), coalesce(availability_365, chr(2)), coalesce(number_of_reviews, chr(2)), coalesce(first_review, chr(2)), coalesce(last_review, chr(2)), coalesce(review_scores_rating, chr(2)), coalesce(instant_bookable, chr(2)), coalesce(license, chr(2))))) AS rn
    FROM listing_snapshots
), parts AS (
    SELECT CAST(id AS BIGINT) AS listing_id, _snapshot_date AS snapshot_date, license,
           array_to_string(
               list_filter(string_split(license, '<br />'), lambda p: p <> '' AND NOT contains(p, 'registration number')),
               ' · ') AS joined
    FROM raw WHERE rn = 1
)
SELECT listing_id, snapshot_date,
       CASE WHEN license IS NULL OR license = '' THEN '—'
            ELSE substring(
                replace(replace(replace(replace(replace(joined, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'),
                1, 90) END AS licencia_corta
FROM parts
