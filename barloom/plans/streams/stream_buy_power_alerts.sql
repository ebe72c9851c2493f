SELECT * FROM ${daily_buy_power} WHERE buy_power > 0.1
