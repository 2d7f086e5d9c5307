-- The landed lines that hold no bad number, as typed results.
CREATE TABLE risk.landed_lines (line_text STRING, drop_date DATE)
USING text
PARTITIONED BY (drop_date)
LOCATION;

CREATE OR REPLACE VIEW risk.landed_results AS
WITH texts AS (
    SELECT
        get(fields, 0) AS jobid,
        nullif(trim(get(fields, 1)), '') AS scenario_text,
        nullif(trim(get(fields, 2)), '') AS migration_text,
        nullif(trim(get(fields, 3)), '') AS default_text
    FROM risk.landed_lines
    -- A generator keeps the filters below from splitting the line again for every field.
    LATERAL VIEW explode(array(split(line_text, ','))) AS fields
),

typed AS (
    SELECT
        *,
        try_cast(scenario_text AS BIGINT) AS scenarioid,
        try_cast(migration_text AS DOUBLE) AS migration_pl,
        try_cast(default_text AS DOUBLE) AS default_pl
    FROM texts
)

-- The casts check a number's form. The patterns shut out what casts allow beyond plain decimals.
SELECT jobid, scenarioid, migration_pl, default_pl
FROM typed
WHERE (scenario_text IS NULL OR (scenarioid IS NOT NULL AND scenario_text NOT RLIKE '[^-+0-9]'))
  AND (migration_text IS NULL OR abs(migration_pl) < double('inf'))
  AND (default_text IS NULL OR abs(default_pl) < double('inf'))
  AND concat_ws('', migration_text, default_text) NOT RLIKE '[^-+.0-9eE]'
