-- The published report: each job's 99% value at risk, with its business day and desk.
SELECT jobid, run_date, desk, result_count, place_pl AS var_pl
FROM job_order_statistics LEFT JOIN job_books USING (jobid)
WHERE statistic = 'tail'
