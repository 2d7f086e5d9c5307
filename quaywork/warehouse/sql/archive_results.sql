# Moves the results of business days before a cutoff to the archive, and publishes control counts.
DECLARE cutoff DATE DEFAULT @cutoff;

CREATE TABLE IF NOT EXISTS site.archive (
    jobid STRING, scenarioid INT64, migration_pl FLOAT64, default_pl FLOAT64, run_date DATE
)
PARTITION BY run_date;

CREATE TEMP TABLE old_jobs AS SELECT jobid, run_date FROM site.risk_runs WHERE run_date < cutoff;

CREATE TEMP TABLE moved AS
SELECT jobid, scenarioid, migration_pl, default_pl, run_date
FROM site.live JOIN old_jobs USING (jobid);

INSERT site.archive SELECT * FROM moved;

DELETE FROM site.live AS live
WHERE EXISTS (SELECT 1 FROM old_jobs WHERE old_jobs.jobid = live.jobid);

CREATE OR REPLACE TABLE site.control AS
SELECT
    jobid,
    COUNTIF(place = "live") AS live_rows,
    COUNTIF(place = "archive") AS archived_rows,
    COUNTIF(place = "moved") AS moved_rows,
    SUM(IF(IS_NAN(amount) OR IS_INF(amount), NULL, amount)) AS archived_sum
FROM (
    SELECT jobid, "archive" AS place, migration_pl AS amount FROM site.archive
    UNION ALL SELECT jobid, "live", NULL FROM site.live
    UNION ALL SELECT jobid, "moved", NULL FROM moved
)
GROUP BY jobid
