-- The landed files as a comma-delimited table of strings, without header or quoting.
-- Spark's CSV source would also skip lines of only tabs or control characters; here they are data.
CREATE TABLE risk.landed_lines (line_text STRING, drop_date DATE)
USING text
PARTITIONED BY (drop_date)
LOCATION;

CREATE OR REPLACE VIEW risk.landed_fields AS
SELECT
    drop_date,
    nullif(get(fields, 0), '') AS jobid,
    nullif(get(fields, 1), '') AS scenarioid,
    nullif(get(fields, 2), '') AS migration_pl,
    nullif(get(fields, 3), '') AS default_pl
FROM (
    SELECT drop_date, split(line_text, ',') AS fields
    FROM risk.landed_lines
    WHERE trim(line_text) <> ''
)
