WITH logs AS (SELECT DISTINCT * FROM model_outputs),
kinds AS (
  SELECT model, CASE WHEN max(len(probability)) = 2 THEN 'binary' WHEN max(len(probability)) > 2 THEN 'multiclass' END AS kind
  FROM logs GROUP BY model),
p AS (
  SELECT l.*, a.address, a.label, k.kind, CASE WHEN a.label = 'white' THEN 0 ELSE 1 END AS truth
  FROM logs l JOIN address_days a USING (record_id) JOIN kinds k USING (model)),
c AS (
  SELECT model, kind,
         CASE WHEN kind = 'binary' THEN CAST(truth AS VARCHAR) ELSE label END AS true_class,
         CASE WHEN kind = 'binary' THEN CAST(CAST(prediction AS INTEGER) AS VARCHAR) ELSE predicted_label END AS predicted_class
  FROM p WHERE prediction IS NOT NULL)
SELECT model, count(*) AS n_rows, count(*) FILTER (WHERE true_class = predicted_class)::DOUBLE / count(*) AS accuracy
FROM c GROUP BY model
