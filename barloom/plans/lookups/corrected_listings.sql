-- One listing row per code and snapshot date.
SELECT * FROM listings
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY listing_id DESC) = 1
