-- Daily net amount, running balance and trailing week for each account and currency.
-- The windows run over days, not transactions, so a house account is no larger than any other.
WITH days AS (
    SELECT
        account_id,
        currency,
        CAST(booked_at AS DATE) AS booked_date,
        count(*) AS txn_count,
        sum(amount) AS net_amount
    FROM (SELECT DISTINCT txn_id, account_id, currency, booked_at, amount FROM transactions)
    GROUP BY account_id, currency, booked_date
)

SELECT
    *,
    CAST(sum(net_amount) OVER so_far AS DECIMAL(24, 2)) AS balance,
    CAST(sum(net_amount) OVER week AS DECIMAL(24, 2)) AS week_amount,
    lag(booked_date) OVER so_far AS previous_date
FROM days
WINDOW
    so_far AS (PARTITION BY account_id, currency ORDER BY booked_date),
    week AS (
        PARTITION BY account_id, currency ORDER BY booked_date
        RANGE BETWEEN 6 PRECEDING AND CURRENT ROW
    )
