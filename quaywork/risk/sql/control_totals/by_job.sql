-- Control totals by job.
SELECT jobid AS label, row_count, total_pl FROM risk.job_totals
