-- The results with no null and finite amounts.
CREATE OR REPLACE VIEW finite_results AS
SELECT jobid, scenarioid, migration_pl, default_pl
FROM risk.scenario_pnl
WHERE jobid IS NOT NULL
  AND scenarioid IS NOT NULL
  AND abs(migration_pl) < double('inf')
  AND abs(default_pl) < double('inf');

-- Those that statistics use: identical rows count once.
CREATE OR REPLACE VIEW usable_results AS
SELECT *, migration_pl + default_pl AS total_pl FROM (SELECT DISTINCT * FROM finite_results)
