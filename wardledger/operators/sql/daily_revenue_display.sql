-- Daily revenue as display text.
WITH r AS (SELECT CAST(created_at AS DATE) AS transaction_date, CAST(sum(full_price) AS DECIMAL(28,2)) AS total_collected
    FROM order_entries
    WHERE cashier IN ('1', '8', '9') AND created_at BETWEEN TIMESTAMP '2024-02-13 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59'
    GROUP BY 1)
SELECT strftime(transaction_date, '%Y-%m-%d') AS transaction_date,
       CASE WHEN total_collected IS NULL THEN NULL
            ELSE 'MWK ' || format('{:,.2f}', CAST(total_collected AS DOUBLE)) END AS total_collected
FROM r
ORDER BY r.transaction_date
