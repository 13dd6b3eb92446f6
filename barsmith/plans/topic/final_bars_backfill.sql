SELECT * FROM production_bars
