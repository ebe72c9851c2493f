WITH bars AS (
    SELECT *, bar_no >= 20 AND close > avg(close) OVER (w ROWS 19 PRECEDING) AS above,
        close = max(close) OVER (w ROWS 251 PRECEDING) AS peaks
    FROM ${closing_bars}
    WINDOW w AS (PARTITION BY code ORDER BY date)
), days AS (
    SELECT coalesce(market, 'unknown') AS market, date, count(*) AS tickers,
        count(*) FILTER (chg > 0) AS advancers, count(*) FILTER (chg < 0) AS decliners,
        count(*) FILTER (above) AS above_ma20, count(*) FILTER (peaks) AS at_peak
    FROM bars LEFT JOIN company_info USING (code)
    GROUP BY 1, 2
)
SELECT *, sum(advancers - decliners) OVER (PARTITION BY market ORDER BY date)::BIGINT AS advance_decline_line
FROM days
