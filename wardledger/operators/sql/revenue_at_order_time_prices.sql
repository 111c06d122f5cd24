WITH priced AS (
    SELECT e.*, (
        SELECT arg_max({'price': c.price}, (c.valid_from, c.price_change_id))
        FROM price_changes c
        WHERE c.service_id = e.service_id AND c.price_type = 'General' AND c.valid_from <= e.order_date
    ).price AS unit_price
    FROM order_entries e
    WHERE e.voided = 0
),
totals AS (
    SELECT s.service_id,
           s.name AS service_name,
           year(order_date)::INT AS year,
           month(order_date)::INT AS month_number,
           count(*) AS lines,
           count(*) - count(unit_price) AS unpriced_lines,
           sum(quantity * unit_price)::DECIMAL(38,2) AS expected_amount,
           (sum(amount_paid) FILTER (unit_price IS NOT NULL))::DECIMAL(28,2) AS total_amount_paid
    FROM priced
    JOIN services s USING (service_id)
    GROUP BY ALL
)
SELECT *, (expected_amount - total_amount_paid)::DECIMAL(38,2) AS total_amount_overdue
FROM totals
ORDER BY service_id, year NULLS FIRST, month_number NULLS FIRST
