"""DuckDB SQL stating what the evaluation jobs return, used by the tests.

Each constant runs over a view named ``eval_outputs``.
"""

_SOFTMAX = """list_transform(logits, lambda x: exp(x - list_max(logits)) /
      list_reduce(list_transform(logits, lambda y: exp(y - list_max(logits))), lambda a, b: a + b))"""

_LSE = """(list_max(logits) + ln(list_reduce(list_transform(logits,
      lambda y: exp(y - list_max(logits))), lambda a, b: a + b)))"""

ACCURACY_BY_STEP = """
SELECT run_id, step, count(*) AS rows,
       avg(CASE WHEN list_position(logits, list_max(logits)) - 1 = label THEN 1.0 ELSE 0.0 END)
         AS accuracy
FROM eval_outputs GROUP BY run_id, step
"""

SPARSE_CROSS_ENTROPY = f"""
SELECT run_id, step, count(*) AS rows, avg({_LSE} - logits[label + 1]) AS loss
FROM eval_outputs GROUP BY run_id, step
"""

CROSS_ENTROPY = SPARSE_CROSS_ENTROPY

SOFTMAX_PREDICT = f"""
SELECT run_id, step, example_id, {_SOFTMAX} AS probabilities,
       list_position(logits, list_max(logits)) - 1 AS prediction
FROM eval_outputs
"""

HARD_LABEL_AUC = """
WITH p AS (
  SELECT run_id, step, label, list_position(logits, list_max(logits)) - 1 AS prediction
  FROM eval_outputs WHERE len(logits) = 2)
SELECT run_id, step,
  sum(CASE WHEN label = 1 AND prediction = 1 THEN 1.0 ELSE 0.0 END)
    / sum(CASE WHEN label = 1 THEN 1.0 END) AS tpr,
  sum(CASE WHEN label = 0 AND prediction = 0 THEN 1.0 ELSE 0.0 END)
    / sum(CASE WHEN label = 0 THEN 1.0 END) AS tnr,
  (tpr + tnr) / 2 AS auc
FROM p GROUP BY run_id, step
"""

_SCORE = "1.0 / (1.0 + exp(-greatest(round(logits[2] - logits[1], 9), -700)))"
_SCORE = f"CASE WHEN {_SCORE} < 1e-300 THEN 0 ELSE {_SCORE} END"

ROC_AUC = f"""
WITH s AS (
  SELECT run_id, step, label, {_SCORE} AS score FROM eval_outputs WHERE len(logits) = 2),
pairs AS (
  SELECT a.run_id, a.step,
         sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS w
  FROM s a JOIN s b ON a.run_id = b.run_id AND a.step = b.step AND a.label = 1 AND b.label <> 1
  GROUP BY a.run_id, a.step),
c AS (
  SELECT run_id, step, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label <> 1) AS negatives
  FROM s GROUP BY run_id, step)
SELECT c.run_id, c.step, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(w, 0) / (positives * negatives) END
         AS auc
FROM c LEFT JOIN pairs USING (run_id, step)
"""

ROC_CURVE = f"""
WITH s AS (
  SELECT run_id, step, label, {_SCORE} AS score FROM eval_outputs WHERE len(logits) = 2),
c AS (
  SELECT run_id, step, count(*) FILTER (WHERE label = 1) AS p,
         count(*) FILTER (WHERE label <> 1) AS n
  FROM s GROUP BY run_id, step HAVING p > 0 AND n > 0),
t AS (SELECT DISTINCT run_id, step, score AS threshold FROM s)
SELECT t.run_id, t.step, t.threshold,
  (SELECT count(*) FROM s WHERE s.run_id = t.run_id AND s.step = t.step AND s.label <> 1
     AND s.score >= t.threshold) / c.n AS fpr,
  (SELECT count(*) FROM s WHERE s.run_id = t.run_id AND s.step = t.step AND s.label = 1
     AND s.score >= t.threshold) / c.p AS tpr
FROM t JOIN c USING (run_id, step)
"""

BUCKETED_AUC = f"""
WITH p AS (
  SELECT run_id, step, label, {_SOFTMAX} AS prob FROM eval_outputs),
pairs AS (
  SELECT run_id, step, unnest(prob) AS score, unnest(range(len(prob))) = label AS truth FROM p),
th AS (
  SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i / 199.0 END AS t
  FROM range(200) r(i)),
cnt AS (
  SELECT run_id, step, i,
    sum(CASE WHEN truth AND score > t THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN truth AND NOT score > t THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN NOT truth AND score > t THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN NOT truth AND NOT score > t THEN 1 ELSE 0 END) AS tn,
    count(*) AS pairs
  FROM pairs, th GROUP BY run_id, step, i),
r AS (
  SELECT run_id, step, i, pairs, (tp + 1e-7) / (tp + fn + 1e-7) AS tpr, fp / (fp + tn + 1e-7) AS fpr
  FROM cnt)
SELECT a.run_id, a.step, max(a.pairs) AS pairs,
       sum((a.fpr - b.fpr) * (a.tpr + b.tpr) / 2) AS auc
FROM r a JOIN r b ON a.run_id = b.run_id AND a.step = b.step AND b.i = a.i + 1
GROUP BY a.run_id, a.step
"""
