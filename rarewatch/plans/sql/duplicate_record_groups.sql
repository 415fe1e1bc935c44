-- groups of equal content: nulls equal, NaN equal NaN
SELECT min(record_id) AS first_record_id, count(*) AS n_rows, address, label
FROM address_days
GROUP BY address, year, day, length, weight, "count", looped, neighbors, income, label
HAVING count(*) >= 2
