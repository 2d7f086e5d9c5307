-- Control totals by desk. Jobs without a known book fall under the null label.
SELECT desk AS label, sum(row_count) AS row_count, sum(total_pl) AS total_pl
FROM risk.job_totals LEFT JOIN risk.job_books USING (jobid)
GROUP BY desk
