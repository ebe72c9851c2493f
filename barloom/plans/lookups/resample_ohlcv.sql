SELECT code, period, date_trunc(period, date)::DATE AS period_start,
    arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
    sum(coalesce(volume, 0))::BIGINT AS volume, count(*) AS bars
FROM (SELECT *, unnest(['month', 'year']) AS period FROM ${traded_bars})
GROUP BY ALL
