first(price ORDER BY arrival) AS open_price,
if(isnan(open_price), open_price, first(price ORDER BY isnan(price), price DESC, arrival)) AS high_price,
if(isnan(open_price), open_price, first(price ORDER BY price, arrival)) AS low_price,
last(price ORDER BY arrival) AS close_price
