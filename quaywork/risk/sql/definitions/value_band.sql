-- Numbers amounts in order, in bands that are 0.07% wide: 1024 for each power of two.
-- Counting per band tells which band holds a given rank, so only that band has to be sorted.
-- Doubles have 4.3 million bands in all, and amounts from a cent to a billion fill 75,000.
CREATE OR REPLACE FUNCTION value_band(amount DOUBLE) RETURNS INT
RETURN nvl(CAST(nanvl(signum(amount), 1) * least(log2(abs(amount)) + 1075, 2100) * 1024 AS INT), 0)
