SELECT label, count(*) AS n_rows FROM address_days GROUP BY label
