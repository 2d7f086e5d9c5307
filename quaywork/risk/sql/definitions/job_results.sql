-- `job_books` with a large job repeated for each of its slices, numbered as in `sliced_results`.
CREATE OR REPLACE VIEW job_slices AS
SELECT /*+ BROADCAST(large_jobs) */
    job_books.*, explode(IF(slices IS NULL, array(0), sequence(1, slices))) AS slice
FROM job_books LEFT JOIN large_jobs USING (jobid);

-- The usable results of registered jobs, with their day and book. They are dealt out by job and
-- slice already, so the join shuffles only the register.
CREATE OR REPLACE VIEW job_results AS
SELECT * EXCEPT (slice) FROM sliced_results JOIN job_slices USING (jobid, slice)
