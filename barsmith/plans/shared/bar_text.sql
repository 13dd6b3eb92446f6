array_to_string(list_transform([open_price, high_price, low_price, close_price], $six_decimals), ',')
