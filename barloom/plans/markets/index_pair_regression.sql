WITH world AS (
    SELECT code, date, close FROM ${all_series} WHERE source = 'index' AND isfinite(close)
)
SELECT * RENAME (index_code AS x_code, code AS y_code),
    printf('Y=%.2f * X + %.2f', slope, intercept) AS line_label
FROM ${tested_regressions}
WHERE index_code <> code
