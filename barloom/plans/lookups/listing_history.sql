WITH snapshots AS (
    SELECT date, row_number() OVER (ORDER BY date) AS snapshot_no
    FROM (SELECT DISTINCT date FROM listings)
), entries AS (
    SELECT *, snapshot_no
        - row_number() OVER (PARTITION BY code, name, market, sector ORDER BY date) AS run
    FROM ${corrected_listings} JOIN snapshots USING (date)
), runs AS (
    SELECT code, name, market, sector, min(date) AS valid_from, max(snapshot_no) AS last_no
    FROM entries
    GROUP BY code, name, market, sector, run
)
SELECT r.code, r.name, r.market, r.sector, r.valid_from, s.date AS valid_to,
    CASE WHEN e.code IS NOT NULL THEN 'changed' WHEN s.date IS NOT NULL THEN 'delisted' END AS ended_by
FROM runs r
LEFT JOIN snapshots s ON s.snapshot_no = r.last_no + 1
LEFT JOIN entries e ON e.code = r.code AND e.date = s.date
