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
t AS (SELECT model, true_class AS cls, count(*) AS support FROM c GROUP BY model, true_class),
pr AS (SELECT model, predicted_class AS cls, count(*) AS predicted FROM c GROUP BY model, predicted_class),
tp AS (SELECT model, true_class AS cls, count(*) AS tp FROM c WHERE true_class IS NOT DISTINCT FROM predicted_class GROUP BY model, true_class),
k AS (SELECT model, cls FROM t UNION SELECT model, cls FROM pr),
tot AS (
  SELECT k.model, k.cls, coalesce(t.support, 0) AS support, coalesce(pr.predicted, 0) AS predicted, coalesce(tp.tp, 0) AS tp
  FROM k
  LEFT JOIN t ON t.model = k.model AND t.cls IS NOT DISTINCT FROM k.cls
  LEFT JOIN pr ON pr.model = k.model AND pr.cls IS NOT DISTINCT FROM k.cls
  LEFT JOIN tp ON tp.model = k.model AND tp.cls IS NOT DISTINCT FROM k.cls),
acc AS (SELECT model, count(*) AS n_rows, count(*) FILTER (WHERE true_class = predicted_class)::DOUBLE / count(*) AS accuracy FROM c GROUP BY model),
f AS (SELECT model, sum(support * 2.0 * tp / (support + predicted)) / sum(support) AS f1 FROM tot WHERE support > 0 GROUP BY model),
sv AS (
  SELECT model,
         count(*) FILTER (WHERE CAST(CAST(probability[2] AS FLOAT) AS DOUBLE) > 0.3) AS alerts_at_served,
         count(*) FILTER (WHERE CAST(CAST(probability[2] AS FLOAT) AS DOUBLE) > 0.3 AND truth = 1) AS caught,
         count(*) FILTER (WHERE truth = 1) AS threats
  FROM p WHERE kind = 'binary' AND prediction IS NOT NULL GROUP BY model)
SELECT acc.model, acc.n_rows, acc.accuracy, f.f1, sv.alerts_at_served,
       CASE WHEN sv.threats > 0 THEN sv.caught::DOUBLE / sv.threats END AS recall_at_served
FROM acc LEFT JOIN f USING (model) LEFT JOIN sv USING (model)
