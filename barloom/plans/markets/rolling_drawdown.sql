WITH fallen AS (
    SELECT source, code, date, adj_close,
        max(adj_close) OVER (PARTITION BY source, code ORDER BY date ROWS 251 PRECEDING) AS peak,
        adj_close / peak - 1 AS drawdown
    FROM ${all_series}
    WHERE adj_close > 0 AND isfinite(adj_close)
)
SELECT *, min(drawdown) OVER (PARTITION BY source, code ORDER BY date ROWS 251 PRECEDING) AS max_drawdown
FROM fallen
