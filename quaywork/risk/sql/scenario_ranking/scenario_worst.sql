-- Each scenario's complete landed lines and the lowest total among them.
SELECT scenarioid, count(*) AS line_count, min(migration_pl + default_pl) AS worst_pl
FROM risk.landed_results
WHERE scenarioid IS NOT NULL AND migration_pl + default_pl IS NOT NULL
GROUP BY scenarioid
