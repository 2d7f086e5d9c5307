CREATE TABLE risk.job_summary (
    jobid STRING,
    row_count BIGINT,
    scenario_count BIGINT,
    first_scenario BIGINT,
    last_scenario BIGINT
)
USING parquet
