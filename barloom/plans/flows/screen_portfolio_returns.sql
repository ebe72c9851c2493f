WITH calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_no
    FROM (SELECT DISTINCT date FROM daily_price)
), picks AS (
    SELECT code, day_no AS picked FROM ${buy_power_follow_through} JOIN calendar USING (date)
), held AS (
    SELECT DISTINCT code, date FROM picks JOIN calendar ON day_no BETWEEN picked + 1 AND picked + 19
), returns AS (
    SELECT date, count(code) AS holdings, avg(coalesce(chg::DOUBLE, 0)) AS daily_return
    FROM calendar LEFT JOIN (held LEFT JOIN daily_price USING (code, date)) USING (date)
    WHERE day_no >= (SELECT min(picked) FROM picks)
    GROUP BY date
), valued AS (
    SELECT *, 100 * product(1 + daily_return / 100) OVER (ORDER BY date) AS portfolio_value, (
        SELECT arg_max(close, i.date) FROM index_price i
        WHERE code = '^HOME' AND isfinite(close) AND close > 0 AND i.date <= returns.date
    ) AS level
    FROM returns
)
SELECT * EXCLUDE (level), portfolio_value / max(portfolio_value) OVER w - 1 AS drawdown,
    level / first(level) OVER w * 100 AS index_value
FROM valued
WINDOW w AS (ORDER BY date)
