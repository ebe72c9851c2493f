WITH world AS ${world_closes}
SELECT code, date, x, y, x_filled, y_filled, slope * x + intercept AS fitted
FROM ${filled_pairs} JOIN ${level_regressions} USING (index_code, code)
WHERE index_code = '^WEST'
