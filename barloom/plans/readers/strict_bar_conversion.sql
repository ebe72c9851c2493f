WITH wanted(place, name, english, korean) AS (
    VALUES (0, 'date', 'Date', '날짜'), (1, 'open', 'Open', '시가'), (2, 'high', 'High', '고가'),
        (3, 'low', 'Low', '저가'), (4, 'close', 'Close', '종가'), (5, 'volume', 'Volume', '거래량')
), bound AS (
    SELECT file_id, code, place, name,
        coalesce(list_position(lines[1], english), list_position(lines[1], korean)) AS position
    FROM ${file_cells}, wanted
    WHERE kind = 'bars'
), fields AS (
    SELECT file_id, line_no, place, name, cells[position] AS text,
        coalesce(trim(text, ' ') IN ('', 'NaN'), true) AS missing,
        NOT missing AND NOT coalesce(
            regexp_full_match(trim(text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(text AS DOUBLE)), false) AS bad
    FROM ${file_lines} JOIN bound USING (file_id)
    WHERE place > 0
), faults AS (
    SELECT * FROM fields WHERE bad
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no, place) = 1
), complete AS (
    SELECT file_id, count(*) AS bars
    FROM (SELECT file_id FROM fields GROUP BY file_id, line_no HAVING NOT bool_or(missing))
    GROUP BY file_id
), headers AS (
    SELECT file_id, code, count(position) = 6 AS readable FROM bound GROUP BY file_id, code
)
SELECT h.file_id, code,
    CASE WHEN NOT readable THEN 'unreadable' WHEN bad THEN 'failed' ELSE 'converted' END AS status,
    CASE WHEN status = 'converted' THEN coalesce(bars, 0) END AS complete_bars,
    line_no AS bad_line, name AS bad_column, text AS bad_value
FROM headers h
LEFT JOIN faults f ON f.file_id = h.file_id AND readable
LEFT JOIN complete c ON c.file_id = h.file_id
