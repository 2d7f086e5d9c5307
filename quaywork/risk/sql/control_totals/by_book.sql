-- Control totals by book. The step list parks this one two levels deep, where steps do not run.
SELECT CAST(book_id AS STRING) AS label, sum(row_count) AS row_count, sum(total_pl) AS total_pl
FROM risk.job_totals LEFT JOIN risk.job_books USING (jobid)
GROUP BY book_id
