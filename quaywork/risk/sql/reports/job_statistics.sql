-- Mean, spread, exact median, default frequency and correlation of each job's results.

-- Stored, so that the tasks that sort and join the jobs follow the size of `job_pieces`.
CREATE OR REPLACE TABLE job_statistics AS
WITH slices AS (
    SELECT *, result_count / sum(result_count) OVER (PARTITION BY jobid) AS share
    FROM job_pieces
    WHERE place = 1
),

-- A job's variance is that within its slices plus that between their means.
centred AS (
    SELECT
        *,
        total_mean - sum(share * total_mean) OVER job AS total_offset,
        migration_mean - sum(share * migration_mean) OVER job AS migration_offset,
        default_mean - sum(share * default_mean) OVER job AS default_offset
    FROM slices
    WINDOW job AS (PARTITION BY jobid)
),

moments AS (
    SELECT
        jobid,
        sum(result_count) AS result_count,
        sum(share * total_mean) AS mean_pl,
        sum(default_count) / sum(result_count) AS default_share,
        -- Merging partial means leaves rounding noise, so constants are told by their range.
        sqrt(try_divide(
            sum(result_count * (total_variance + total_offset * total_offset)),
            sum(result_count) - 1
        )) * sign(max(best_pl) - min(worst_pl)) AS stddev_pl,
        CASE WHEN min(migration_low) < max(migration_high) AND min(default_low) < max(default_high)
            THEN try_divide(
                sum(share * (covariance + migration_offset * default_offset)),
                sqrt(sum(share * (migration_variance + migration_offset * migration_offset)))
                    * sqrt(sum(share * (default_variance + default_offset * default_offset)))
            )
        END AS correlation
    FROM centred
    GROUP BY jobid
),

medians AS (
    SELECT jobid, sum(place_pl / 2) AS median_pl
    FROM job_order_statistics
    WHERE statistic IN ('lower_middle', 'upper_middle')
    GROUP BY jobid
)

SELECT jobid, result_count, mean_pl, stddev_pl, median_pl, default_share, correlation
FROM moments JOIN medians USING (jobid);

SELECT * FROM job_statistics
