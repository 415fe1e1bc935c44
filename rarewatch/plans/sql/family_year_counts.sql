SELECT label, year, count(*) AS n_rows, count(DISTINCT address) AS n_addresses
FROM address_days
WHERE label IS NOT NULL AND label <> 'white'
GROUP BY label, year
