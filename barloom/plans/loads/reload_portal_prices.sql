SELECT * FROM daily_price WHERE date < ${high_water_mark}
UNION ALL
SELECT * FROM ${new_portal_bars}
