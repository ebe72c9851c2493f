-- The listing of the latest snapshot date.
SELECT code, market, name, sector, industry
FROM ${corrected_listings}
WHERE date = (SELECT max(date) FROM listings)
