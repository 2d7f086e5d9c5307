# The quote summary as of the last export.
CREATE TABLE site.summary (
    broker_id INT64, product STRING, cover_start DATE, quote_count INT64, premium_sum NUMERIC(22, 2)
) AS
SELECT broker_id, product, cover_start, COUNT(*), IFNULL(SUM(premium), 0)
FROM (
    SELECT DISTINCT quote_id, broker_id, product, cover_start, premium
    FROM site.policy_quotes_mirror
)
GROUP BY broker_id, product, cover_start
