-- Each job's worst result, of those with no null and finite amounts.
SELECT jobid, worst.scenarioid, worst.total_pl
FROM (
    SELECT jobid, min(struct(migration_pl + default_pl + 0 AS total_pl, scenarioid)) AS worst
    FROM scenario_pnl
    WHERE jobid IS NOT NULL
      AND scenarioid IS NOT NULL
      AND abs(migration_pl) < double('inf')
      AND abs(default_pl) < double('inf')
    GROUP BY jobid
)
ORDER BY jobid
