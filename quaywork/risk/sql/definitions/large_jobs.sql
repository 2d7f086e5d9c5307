-- The jobs too large for one task, with the number of slices to cut each into, from one scan.
-- Each holds over 1/100,000 of all rows, which bounds this list and makes it safe to broadcast.
-- A job is repetitive if repeats of its scenarios are over a quarter of it and 2% of the table.
CREATE OR REPLACE TABLE job_sizes AS
SELECT jobid, count(*) AS row_count, approx_count_distinct(scenarioid, 0.1) AS scenario_count
FROM risk.scenario_pnl
GROUP BY jobid;

CREATE OR REPLACE VIEW large_jobs AS
SELECT
    jobid,
    ceil(row_count / greatest(2048, all_rows / 100000)) AS slices,
    row_count - scenario_count > greatest(all_rows / 50, row_count / 4) AS is_repetitive
FROM (SELECT *, (SELECT sum(row_count) FROM job_sizes) AS all_rows FROM job_sizes)
WHERE row_count > greatest(2048, all_rows / 100000)
