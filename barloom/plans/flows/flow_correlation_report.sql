SELECT code, name, date, close, inst_cum, foreign_cum, inst_cum_ma5, foreign_cum_ma5, corr_inst,
    corr_foreign, ${leader} AS leader, market_cap
FROM ${cumulative_flow_panel} JOIN (SELECT DISTINCT * FROM market_caps) USING (code, date)
WHERE date = DATE '2023-08-10' AND COLUMNS(*) IS NOT NULL
