# Applies the net effect of the quotes that changed since the last export to the summary.
MERGE site.summary AS stored
USING (
    SELECT
        broker_id, product, cover_start,
        SUM(effect) AS quote_count,
        SUM(IF(effect > 0, IFNULL(premium, 0), -IFNULL(premium, 0))) AS premium_sum
    FROM (
        # A version that is in both tables cancels out, however often each repeats it.
        SELECT
            quote_id, broker_id, product, cover_start, premium,
            DIV(MIN(side) + MAX(side), 2) AS effect
        FROM (
            SELECT quote_id, broker_id, product, cover_start, premium, 1 AS side
            FROM site.policy_quotes
            UNION ALL
            SELECT quote_id, broker_id, product, cover_start, premium, -1
            FROM site.policy_quotes_mirror
        )
        GROUP BY quote_id, broker_id, product, cover_start, premium
    )
    WHERE effect != 0
    GROUP BY broker_id, product, cover_start
) AS net
ON stored.broker_id IS NOT DISTINCT FROM net.broker_id
    AND stored.product IS NOT DISTINCT FROM net.product
    AND stored.cover_start IS NOT DISTINCT FROM net.cover_start
WHEN MATCHED AND stored.quote_count + net.quote_count = 0 THEN DELETE
WHEN MATCHED THEN UPDATE SET
    quote_count = stored.quote_count + net.quote_count,
    premium_sum = stored.premium_sum + net.premium_sum
WHEN NOT MATCHED THEN INSERT ROW
