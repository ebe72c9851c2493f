WITH world AS ${world_closes}
SELECT code, index_code, n, r, r_squared, slope, intercept,
    printf('%s x %s (R = %.2f)', index_code, code, r) AS caption
FROM ${level_regressions}
WHERE r IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY r_squared DESC, index_code) = 1
