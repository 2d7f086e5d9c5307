CREATE TABLE risk.scenario_ranks (
    scenarioid BIGINT, line_count BIGINT, worst_pl DOUBLE, scenario_rank BIGINT
)
USING parquet
