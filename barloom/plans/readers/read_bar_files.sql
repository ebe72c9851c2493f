WITH lines AS (
    SELECT *, coalesce(list_position(header, 'Date'), list_position(header, '날짜')) AS date_at,
        list_transform(cells, lambda t: CASE
            WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(t AS DOUBLE))
            THEN try_cast(t AS DOUBLE)
        END) AS v
    FROM ${file_lines}
    WHERE kind = 'bars' AND code IS NOT NULL AND len(cells) = len(header)
), typed AS (
    SELECT code, try_strptime(replace(cells[date_at], '-', ''), '%Y%m%d')::DATE AS date,
        v[coalesce(list_position(header, 'Open'), list_position(header, '시가'))] AS open,
        v[coalesce(list_position(header, 'High'), list_position(header, '고가'))] AS high,
        v[coalesce(list_position(header, 'Low'), list_position(header, '저가'))] AS low,
        v[coalesce(list_position(header, 'Close'), list_position(header, '종가'))] AS close,
        v[coalesce(list_position(header, 'Volume'), list_position(header, '거래량'))] AS volume,
        v[list_position(header, 'Adj Close')] AS adj_close,
        coalesce(v[list_position(header, '등락률')], v[list_position(header, 'Change')] * 100) AS chg,
        file_id, line_no
    FROM lines
    WHERE regexp_full_match(cells[date_at], '\d{4}-\d{2}-\d{2}|\d{8}')
        AND len(list_filter(v, lambda x, i: x IS NULL AND i <> date_at)) = 0
)
SELECT * EXCLUDE (line_no) FROM typed
WHERE COLUMNS(['date', 'open', 'high', 'low', 'close', 'volume']) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY file_id DESC, line_no DESC) = 1
