WITH world AS ${world_closes}
SELECT * FROM ${tested_regressions}
