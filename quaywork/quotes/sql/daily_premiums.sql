-- Quote rows and their premium by day and product.
SELECT
    CAST(quoted_at AS DATE) AS quote_date,
    product,
    count(*) AS row_count,
    sum(premium) AS premium_sum
FROM quotes
GROUP BY quote_date, product
