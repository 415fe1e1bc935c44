WITH c AS (SELECT label, count(*) AS n_rows FROM address_days WHERE label IS NOT NULL GROUP BY label)
SELECT label, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, label ASC) - 1 AS DOUBLE) AS label_index
FROM c
