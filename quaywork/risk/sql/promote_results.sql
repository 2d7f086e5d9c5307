# Adds the staging project's results to those of the default project.
INSERT risk.results (jobid, scenarioid, migration_pl, default_pl)
SELECT jobid, scenarioid, migration_pl, default_pl FROM `risk-stage.risk.results`
