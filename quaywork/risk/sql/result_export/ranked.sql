-- Every result with no null and finite amounts, worst first. Adding zero turns -0.0 into 0.0.
SELECT jobid, scenarioid, migration_pl + default_pl + 0 AS total_pl
FROM scenario_pnl
WHERE jobid IS NOT NULL
  AND scenarioid IS NOT NULL
  AND abs(migration_pl) < double('inf')
  AND abs(default_pl) < double('inf')
ORDER BY total_pl, jobid, scenarioid
