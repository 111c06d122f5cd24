-- Final state of the deduplicated order-line load: one row per distinct line.
SELECT DISTINCT order_entry_id, patient_id, service_id, quantity, full_price, amount_paid, voided, cashier, order_date, created_at FROM order_entries
