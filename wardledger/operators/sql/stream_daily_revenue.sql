-- Final state of the streamed daily revenue: per entry date over all time, cashiers 1, 8 and 9.
SELECT CAST(created_at AS DATE) AS transaction_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(full_price) AS DECIMAL(28,2)) AS total_collected
FROM order_entries
WHERE cashier IN ('1', '8', '9')
GROUP BY 1
ORDER BY 1
