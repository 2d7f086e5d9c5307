-- Every landed line that holds no bad number.
SELECT jobid, scenarioid, migration_pl, default_pl FROM risk.landed_results
