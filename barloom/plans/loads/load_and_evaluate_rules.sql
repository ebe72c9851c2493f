WITH loaded AS ${load_daily_price}
SELECT * FROM (WITH daily_price AS (SELECT * FROM loaded) SELECT * FROM ${rule_standings})
