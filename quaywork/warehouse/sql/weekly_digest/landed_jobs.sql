# Landed lines by job, with the share of them that has a readable scenario number.
WITH cut AS (SELECT SPLIT(line, ",") AS fields FROM landed_lines)

SELECT
    "landed" AS section,
    REGEXP_EXTRACT(fields[OFFSET(0)], r"job_(\w+)") AS label,
    COUNT(*) AS row_count,
    SAFE_DIVIDE(COUNTIF(REGEXP_CONTAINS(fields[SAFE_ORDINAL(2)], r"^\d+$")), COUNT(*)) AS amount,
FROM cut
GROUP BY label
