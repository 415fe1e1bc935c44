-- every record on exactly one side
SELECT record_id, CASE WHEN label = 'white' THEN 'safe' ELSE 'threat' END AS side
FROM address_days
