WITH checks AS (
    SELECT 'daily_price' AS table_name, code, date,
        unnest(['missing_value', 'negative_value', 'high_below_low', 'outside_range']) AS fault,
        unnest([
            open + high + low + close + volume + chg IS NULL,
            open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0,
            high < low,
            low > 0 AND low <= high
                AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high)
        ]) AS found
    FROM daily_price
    UNION ALL
    SELECT 'daily_agent', code, date, unnest(['missing_value', 'wrong_total', 'unbalanced']),
        unnest([classes + tot IS NULL, classes <> tot, classes <> 0])
    FROM (SELECT *, kt + bh + ts + sm + bk + ek + yk + eb + pe + fr + ef AS classes FROM daily_agent)
)
SELECT * EXCLUDE (found) FROM checks WHERE found
