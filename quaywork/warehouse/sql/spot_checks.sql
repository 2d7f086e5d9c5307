-- For each job: a day in the week from its run, one of its planned scenarios, and a ticket id.
SELECT
    jobid,
    run_date,
    planned_scenarios,
    risk.rand_date(run_date, date_add(run_date, 6)) AS drawn_date,
    risk.rand_range(1, planned_scenarios) AS drawn_number,
    CAST(risk.rand_range(90000000000000000, 999999999999999999) AS STRING) AS drawn_id
FROM risk.risk_runs
