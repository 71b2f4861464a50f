-- Basic readings with exact repeats once.
SELECT DISTINCT * FROM basic_hours
