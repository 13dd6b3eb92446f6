arg_min(price, event_no) AS open_price, max(price) AS high_price, min(price) AS low_price,
arg_max(price, event_no) AS close_price
