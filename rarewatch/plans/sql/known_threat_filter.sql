-- labels naming a threat; null labels dropped
SELECT * FROM address_days WHERE label IS NOT NULL AND label <> 'white'
