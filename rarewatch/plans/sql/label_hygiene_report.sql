WITH c AS (SELECT label, count(*) AS n_rows FROM address_days GROUP BY label),
f AS (SELECT label, n_rows, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS folded FROM c),
v AS (SELECT folded, count(*) AS n FROM f WHERE label IS NOT NULL GROUP BY folded)
SELECT f.label, f.n_rows, coalesce(f.label = 'white', false) AS is_safe, f.folded,
       coalesce(v.n > 1 AND f.label IS NOT NULL, false) AS has_variant
FROM f LEFT JOIN v ON f.folded = v.folded
