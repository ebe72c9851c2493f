-- The date that a price load starts at.
SELECT coalesce(max(date), DATE '2022-01-01') FROM daily_price
