-- Quotes with a premium of at least 1000, by broker and product. A repeated quote counts once.
CREATE OR REPLACE VIEW high_cost_quotes AS
SELECT
    broker_id,
    product,
    count(*) AS quote_count,
    count_if(purchased) AS purchased_count,
    sum(premium) AS premium_sum,
    max(premium) AS premium_max
FROM (
    SELECT DISTINCT quote_id, broker_id, product, premium, purchased
    FROM quotes
    WHERE premium >= 1000
)
GROUP BY broker_id, product
