-- Each registered job with the desk and limit of its book, null if the book is unknown.
CREATE OR REPLACE VIEW job_books AS
SELECT runs.jobid, runs.run_date, runs.rerun_of, books.book_id, books.desk, books.loss_limit
FROM risk.risk_runs AS runs
LEFT JOIN risk.risk_books AS books ON books.book_id = runs.book_id
