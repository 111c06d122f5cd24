WITH lines AS (SELECT DISTINCT order_entry_id, amount_paid FROM order_entries),
visits AS (
    SELECT visit_id,
           list(DISTINCT receipt_id) FILTER (receipt_id IS NOT NULL) AS receipt_ids,
           list(DISTINCT order_entry_id) FILTER (order_entry_id IS NOT NULL) AS line_ids,
           sum(amount) FILTER (receipt_id IS NOT NULL AND order_entry_id IS NOT NULL) AS settled
    FROM settlements
    GROUP BY 1
),
received AS (
    SELECT visit_id, count(r.receipt_id) AS found, sum(r.amount) AS total
    FROM (SELECT visit_id, unnest(receipt_ids) AS receipt_id FROM visits) JOIN receipts r USING (receipt_id)
    GROUP BY 1
),
paid AS (
    SELECT visit_id, count(l.order_entry_id) AS found, sum(l.amount_paid) AS total
    FROM (SELECT visit_id, unnest(line_ids) AS order_entry_id FROM visits) JOIN lines l USING (order_entry_id)
    GROUP BY 1
)
SELECT v.visit_id,
       coalesce(len(receipt_ids), 0) AS receipts,
       coalesce(len(line_ids), 0) AS lines,
       coalesce(len(receipt_ids), 0) + coalesce(len(line_ids), 0) - coalesce(r.found, 0) - coalesce(p.found, 0) AS missing,
       coalesce(r.total, 0)::DECIMAL(28,2) AS received,
       coalesce(p.total, 0)::DECIMAL(28,2) AS paid,
       coalesce(v.settled, 0)::DECIMAL(28,2) AS settled,
       (coalesce(r.total, 0) - coalesce(p.total, 0))::DECIMAL(29,2) AS difference
FROM visits v
LEFT JOIN received r USING (visit_id)
LEFT JOIN paid p USING (visit_id)
