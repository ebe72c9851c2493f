-- Major investors' net buying per fetched code-day that has a positive market value.
SELECT code, date, fetch_id, coalesce(list_sum([ts, sm, yk, fr]), 0)::BIGINT AS major_net,
    market_cap, major_net / market_cap * 100 AS buy_power
FROM ${latest_fetches} JOIN (SELECT DISTINCT * FROM market_caps) USING (code, date)
WHERE market_cap > 0
