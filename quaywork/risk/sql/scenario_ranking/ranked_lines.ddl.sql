CREATE TABLE risk.ranked_lines (
    jobid STRING,
    scenarioid BIGINT,
    total_pl DOUBLE,
    line_count BIGINT,
    worst_pl DOUBLE,
    scenario_rank BIGINT
)
USING parquet
