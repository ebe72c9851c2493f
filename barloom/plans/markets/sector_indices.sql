WITH calendar AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS day_before FROM (SELECT DISTINCT date FROM daily_price)
), weighted AS (
    SELECT p.code, p.date, p.chg::DOUBLE AS chg, m.market_cap::DOUBLE AS weight
    FROM daily_price p
    JOIN calendar c ON c.date = p.date
    JOIN (SELECT DISTINCT * FROM market_caps) m ON m.code = p.code AND m.date = c.day_before
    WHERE p.chg IS NOT NULL AND m.market_cap > 0
), whole_market AS (
    SELECT date, sum(chg * weight) / sum(weight) AS market_return FROM weighted GROUP BY date
), sectors AS (
    SELECT coalesce(sector, 'unknown') AS sector, w.date, count(*) AS members,
        sum(chg * weight) / sum(weight) AS daily_return
    FROM weighted w ASOF LEFT JOIN ${corrected_listings} l ON l.code = w.code AND w.date >= l.date
    GROUP BY ALL
)
SELECT sector, date, members, daily_return, daily_return - market_return AS excess_return,
    100 * product(1 + daily_return / 100) OVER (PARTITION BY sector ORDER BY date) AS index_value
FROM sectors JOIN whole_market USING (date)
