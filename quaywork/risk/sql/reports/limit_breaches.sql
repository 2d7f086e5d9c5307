-- The jobs with scenarios that lose more than their book's limit.
SELECT
    jobid,
    book_id,
    loss_limit,
    count(*) AS result_count,
    count_if(-total_pl > loss_limit) AS breach_count,
    count_if(-total_pl > loss_limit) / count(*) AS breach_share,
    max(-total_pl) - loss_limit AS worst_excess
FROM job_results
WHERE abs(loss_limit) < double('inf')
GROUP BY jobid, book_id, loss_limit
HAVING breach_count > 0
