WITH prices AS ${load_daily_price}, companies AS ${load_company_info}, days AS (
    SELECT code, name, date, close, ts + sm + yk AS inst_net, fr AS foreign_net
    FROM prices JOIN ${load_daily_agent} USING (code, date) JOIN companies USING (code)
    WHERE date > DATE '2023-04-30' AND date <= DATE '2023-08-30'
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY code ORDER BY date))::INTEGER AS bar_no FROM prices
), months AS (
    WITH daily_price AS (SELECT * FROM prices)
    SELECT * FROM ${resample_ohlcv} WHERE period = 'month' AND period_start = DATE '2023-08-01'
), breadth AS (
    WITH daily_price AS (SELECT * FROM prices), company_info AS (SELECT * FROM companies)
    SELECT * FROM ${market_breadth}
)
SELECT p.code, c.name, c.market, p.close, v.market_cap, p.bar_no, m.open AS month_open,
    m.high AS month_high, m.low AS month_low, m.volume AS month_volume, f.inst_cum, f.foreign_cum,
    b.advancers, b.decliners, b.advance_decline_line
FROM numbered p
LEFT JOIN companies c ON c.code = p.code
LEFT JOIN (SELECT DISTINCT * FROM market_caps) v ON v.code = p.code AND v.date = p.date
LEFT JOIN months m ON m.code = p.code
LEFT JOIN ${panel_of_days} f ON f.code = p.code AND f.date = p.date
LEFT JOIN breadth b ON b.market = coalesce(c.market, 'unknown') AND b.date = p.date
WHERE p.date = DATE '2023-08-30'
