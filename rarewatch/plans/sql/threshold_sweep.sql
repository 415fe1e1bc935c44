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
  FROM p WHERE prediction IS NOT NULL),
s AS (SELECT model, probability[2] AS score, truth FROM p WHERE kind = 'binary' AND probability IS NOT NULL),
th AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
m AS (
  SELECT s.model, th.threshold,
         count(*) FILTER (WHERE CAST(CAST(score AS FLOAT) AS DOUBLE) > th.threshold) AS alerts,
         count(*) FILTER (WHERE CAST(CAST(score AS FLOAT) AS DOUBLE) > th.threshold AND truth = 1) AS tp,
         count(*) FILTER (WHERE truth = 1) AS pos, count(*) AS n
  FROM s CROSS JOIN th GROUP BY s.model, th.threshold)
SELECT model, threshold, alerts, tp, alerts - tp AS fp, pos - tp AS fn, n - alerts - (pos - tp) AS tn,
       CASE WHEN alerts > 0 THEN tp::DOUBLE / alerts END AS "precision",
       CASE WHEN pos > 0 THEN tp::DOUBLE / pos END AS recall
FROM m
