-- Control totals by business day. Unregistered jobs fall under the null label.
SELECT CAST(run_date AS STRING) AS label, sum(row_count) AS row_count, sum(total_pl) AS total_pl
FROM risk.job_totals LEFT JOIN risk.risk_runs USING (jobid)
GROUP BY run_date
