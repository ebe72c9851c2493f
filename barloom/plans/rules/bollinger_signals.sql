-- The traded bars with the signals and the size of the Bollinger rule.
WITH banded AS (
    SELECT *, sum(close) OVER w AS total,
        total - 2 * sqrt(20 * sum(close::HUGEINT * close) OVER w - total * total) AS lower_20
    FROM ${traded_bars}
    WINDOW w AS (PARTITION BY code ORDER BY date ROWS 19 PRECEDING)
)
SELECT *, bar_no >= 20 AND 20 * low < lower_20 AS entry_signal,
    bar_no >= 20 AND 20 * high < total AS exit_signal,
    try_cast(floor(20 * 20000000 / lower_20) AS BIGINT) AS shares
FROM banded
