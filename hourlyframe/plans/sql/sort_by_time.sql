-- Basic readings, every row (the order is checked separately).
SELECT * FROM basic_hours
