WITH RECURSIVE sectors AS (
    SELECT code, sector FROM listings
    WHERE code IN (SELECT code FROM ${change_series})
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY date DESC, listing_id DESC) = 1
        AND sector IS NOT NULL
), links AS (
    SELECT unnest([code_a, code_b]) AS code, unnest([code_b, code_a]) AS peer
    FROM ${all_correlated_pairs}
    JOIN sectors a ON a.code = code_a
    JOIN sectors b ON b.code = code_b AND b.sector = a.sector
), reached AS (
    SELECT code, code AS peer FROM sectors
    UNION
    SELECT r.code, l.peer FROM reached r JOIN links l ON l.code = r.peer
)
SELECT code, sector, min(peer) AS group_code, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.code = sectors.code) AS links
FROM sectors JOIN reached USING (code)
GROUP BY code, sector
