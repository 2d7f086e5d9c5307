-- The results in which something defaulted.
SELECT * FROM risk.results WHERE default_pl < 0
