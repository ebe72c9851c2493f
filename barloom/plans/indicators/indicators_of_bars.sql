-- Every indicator over the numbered "bars" that the including statement defines. The recursive
-- ones are stepped bar by bar: each is a plain mean until it is seeded, then moves by its weight.
WITH RECURSIVE moves AS (
    SELECT *, greatest(close - lag(close) OVER w, 0) AS rise,
        greatest(lag(close) OVER w - close, 0) AS fall,
        CASE WHEN bar_no > 1
            THEN greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w)
        END AS true_range,
        CASE WHEN bar_no >= 15 THEN avg(close) OVER (w ROWS 14 PRECEDING) END AS sma,
        list(close) OVER (w ROWS 24 PRECEDING) AS last_25,
        CASE WHEN bar_no >= 14
            THEN 100 * (close - min(low) OVER f) / nullif(max(high) OVER f - min(low) OVER f, 0)
        END AS raw_k
    FROM bars
    WINDOW w AS (PARTITION BY code ORDER BY date), f AS (PARTITION BY code ORDER BY date ROWS 13 PRECEDING)
), steps (code, n, e12, e25, e26, signal, gain0, loss0, gain, loss, smoothed, ranged) AS (
    SELECT code, bar_no, close::DOUBLE, close::DOUBLE, close::DOUBLE, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0
    FROM moves WHERE bar_no = 1
    UNION ALL
    SELECT m.code, bar_no,
        e12 + (close - e12) * if(bar_no <= 12, 1 / bar_no, 2 / 13) AS next_12,
        e25 + (close - e25) * if(bar_no <= 25, 1 / bar_no, 2 / 26),
        e26 + (close - e26) * if(bar_no <= 26, 1 / bar_no, 2 / 27) AS next_26,
        if(bar_no < 26, 0, signal
            + (next_12 - next_26 - signal) * if(bar_no <= 34, 1 / (bar_no - 25), 2 / 10)),
        gain0 + (rise - gain0) / 14,
        loss0 + (fall - loss0) / 14,
        gain + (rise - gain) / least(n, 14) AS next_gain,
        loss + (fall - loss) / least(n, 14) AS next_loss,
        if(bar_no < 15, 0, smoothed
            + (if(next_loss = 0, 100, 100 - 100 / (1 + next_gain / next_loss)) - smoothed)
            / least(bar_no - 14, 10)),
        ranged + (true_range - ranged) / least(n, 14)
    FROM steps s JOIN moves m ON m.code = s.code AND m.bar_no = s.n + 1
), measured AS (
    SELECT m.code, date, bar_no, close, sma, raw_k, true_range,
        CASE WHEN n >= 25 THEN e25 END AS ema,
        CASE WHEN n >= 25 THEN list_sum(list_transform(last_25, lambda c, i: c * i)) / 325 END AS wma,
        CASE WHEN count(raw_k) OVER t = 3 THEN avg(raw_k) OVER t END AS slow_k,
        CASE WHEN n >= 26 THEN e12 - e26 END AS macd_line,
        CASE WHEN n >= 34 THEN signal END AS signal_line,
        CASE WHEN n >= 14 THEN if(loss0 = 0, 100, 100 - 100 / (1 + gain0 / loss0)) END AS zero_seeded_rsi,
        CASE WHEN n >= 15 THEN if(loss = 0, 100, 100 - 100 / (1 + gain / loss)) END AS rsi,
        CASE WHEN n >= 24 THEN smoothed END AS rsi_smoothed,
        CASE WHEN n >= 15 THEN ranged END AS atr
    FROM moves m JOIN steps s ON s.code = m.code AND s.n = m.bar_no
    WINDOW t AS (PARTITION BY m.code ORDER BY date ROWS 2 PRECEDING)
)
SELECT *, macd_line - signal_line AS histogram,
    CASE WHEN count(slow_k) OVER t = 3 THEN avg(slow_k) OVER t END AS slow_d
FROM measured
WINDOW t AS (PARTITION BY code ORDER BY date ROWS 2 PRECEDING)
