CREATE TABLE risk.losses (jobid STRING, scenarioid BIGINT, migration_pl DOUBLE, default_pl DOUBLE)
USING parquet
