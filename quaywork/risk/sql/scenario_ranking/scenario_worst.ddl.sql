CREATE TABLE risk.scenario_worst (scenarioid BIGINT, line_count BIGINT, worst_pl DOUBLE)
USING parquet
