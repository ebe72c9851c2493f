SELECT *, row_number() OVER (ORDER BY date)::INTEGER AS bar_no, strftime(date, '%Y%m%d') AS date_text
FROM daily_price
WHERE code = '0000010'
