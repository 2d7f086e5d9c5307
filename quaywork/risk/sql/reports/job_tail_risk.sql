-- Each job's 99% value at risk and expected shortfall. Losses stay negative.
SELECT
    jobid,
    result_count,
    place AS tail_count,
    place_pl AS var_pl,
    -- Rounding must not carry the mean past the values it is taken over.
    greatest(worst_pl, least(place_pl, sum_to_place / place)) AS shortfall_pl,
    worst_pl
FROM job_order_statistics
WHERE statistic = 'tail'
