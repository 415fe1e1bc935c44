-- 0 only for an exact 'white' label; null and every variant give 1
SELECT record_id, CAST(CASE WHEN label = 'white' THEN 0 ELSE 1 END AS INTEGER) AS binary_label
FROM address_days
