-- All that the statistics need of the results, from one scan and one shuffle.
--
-- Placing the totals and taking moments use the layout and order of `sliced_results`. Of a small
-- job, whose slice is null here, only the rows at the wanted places are kept. A large job keeps all
-- its totals for `job_order_statistics`. Each slice's first row has its moments.
CREATE OR REPLACE TABLE job_pieces AS
WITH placed AS (
    SELECT
        jobid, nullif(slice, 0) AS slice, total_pl,
        count(*) OVER so_far AS place,
        sum(total_pl) OVER so_far AS sum_to_place,
        count(*) OVER whole AS result_count,
        count_if(default_pl < 0) OVER whole AS default_count,
        min(total_pl) OVER whole AS worst_pl,
        max(total_pl) OVER whole AS best_pl,
        avg(total_pl) OVER whole AS total_mean,
        var_pop(total_pl) OVER whole AS total_variance,
        min(migration_pl) OVER whole AS migration_low,
        max(migration_pl) OVER whole AS migration_high,
        avg(migration_pl) OVER whole AS migration_mean,
        var_pop(migration_pl) OVER whole AS migration_variance,
        min(default_pl) OVER whole AS default_low,
        max(default_pl) OVER whole AS default_high,
        avg(default_pl) OVER whole AS default_mean,
        var_pop(default_pl) OVER whole AS default_variance,
        covar_pop(migration_pl, default_pl) OVER whole AS covariance
    FROM sliced_results
    WINDOW
        so_far AS (PARTITION BY jobid, slice ORDER BY total_pl ROWS UNBOUNDED PRECEDING),
        whole AS (
            PARTITION BY jobid, slice ORDER BY total_pl
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        )
)

SELECT *
FROM placed
WHERE slice IS NOT NULL
   OR place IN (1, (result_count + 99) div 100, (result_count + 1) div 2, result_count div 2 + 1)
