# One flat row for each quote, for reporting.
CREATE TEMP TABLE quotes AS
SELECT
    quote_id,
    TRIM(product, " ") AS product,
    DATE(TIMESTAMP(quoted_at), "America/New_York") AS local_date,
    premium,
    TO_JSON_STRING(ARRAY(
        SELECT AS STRUCT driver.age AS age, driver.claims AS claims
        FROM UNNEST(drivers) AS driver
        WHERE driver.age IS NOT NULL
        ORDER BY driver.age, driver.claims
    )) AS drivers_json
FROM site.policy_quotes
QUALIFY ROW_NUMBER() OVER (PARTITION BY quote_id ORDER BY quoted_at) = 1;

CREATE OR REPLACE TABLE site.quote_extract AS
# A product's quotes are many, but its distinct premiums are few: only those are sorted.
WITH premiums AS (
    SELECT
        product,
        premium,
        COUNT(*) AS copies,
        SUM(COUNT(*)) OVER (PARTITION BY product ORDER BY premium) AS last_place,
        SUM(COUNT(*)) OVER (PARTITION BY product) AS quote_count
    FROM quotes
    WHERE premium IS NOT NULL
    GROUP BY product, premium
),

medians AS (
    SELECT product, CAST(AVG(premium) AS FLOAT64) AS median_premium
    FROM premiums
    WHERE 2 * last_place >= quote_count AND 2 * (last_place - copies) <= quote_count
    GROUP BY product
)

SELECT
    quote_id,
    quotes.product,
    local_date,
    LAST_DAY(local_date, MONTH) AS month_end,
    FORMAT("%'.2f", premium) AS premium_text,
    median_premium,
    drivers_json
FROM quotes LEFT JOIN medians ON quotes.product IS NOT DISTINCT FROM medians.product
