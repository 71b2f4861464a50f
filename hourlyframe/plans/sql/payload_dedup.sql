-- Landed payload rows with exact repeats once.
SELECT DISTINCT * FROM payloads
