-- The leading side of a row with both correlations.
CASE
    WHEN corr_inst > corr_foreign AND corr_inst > 0.8 THEN 'inst'
    WHEN corr_foreign > corr_inst AND corr_foreign > 0.8 THEN 'foreign'
    ELSE ''
END
