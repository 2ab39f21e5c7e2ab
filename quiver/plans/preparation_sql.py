"""DuckDB SQL stating what the preparation and conversion jobs return.

Each constant runs over views named after the tables.
"""

ASSEMBLE_EXAMPLES = """
SELECT l_orderkey, l_linenumber,
       [l_quantity::FLOAT, l_discount::FLOAT, l_tax::FLOAT] AS features,
       l_extendedprice::DOUBLE AS label
FROM lineitem
"""

VALIDATE_EXAMPLES = """
WITH s AS (
  SELECT example_id, task, features, label,
         CASE task WHEN 'tumor' THEN 9 WHEN 'flower' THEN 4 END AS n,
         CASE task WHEN 'tumor' THEN 2 WHEN 'flower' THEN 3 END AS k
  FROM examples),
r AS (
  SELECT example_id, task,
    CASE WHEN n IS NULL THEN 'unknown_task'
         WHEN len(features) <> n THEN 'length'
         WHEN list_count(features) < len(features) THEN 'null_element'
         WHEN len(list_filter(features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
         WHEN label IS NULL THEN 'null_label'
         WHEN label < 0 OR label >= k THEN 'label_range' END AS reason
  FROM s)
SELECT * FROM r WHERE reason IS NOT NULL
"""

ONE_HOT_LABELS = """
SELECT example_id,
  CASE WHEN label IS NULL OR task NOT IN ('tumor', 'flower') THEN NULL
       ELSE list_transform(range(CASE task WHEN 'tumor' THEN 2 ELSE 3 END),
                           lambda j: CASE WHEN j = label THEN 1.0 ELSE 0.0 END::DOUBLE) END
    AS one_hot
FROM examples
"""

SPARSE_TO_COO = """
SELECT example_id, (i - 1)::INT AS pos, ids[i] AS id,
       CASE WHEN i <= len("values") THEN "values"[i] END AS value
FROM (SELECT example_id, ids, "values", unnest(range(1, len(ids) + 1)) AS i
      FROM sparse_examples)
"""

RESHAPE_FEATURES = """
SELECT scan_id, list_transform(range(height), lambda r: pixels[r * width + 1 : r * width + width])
  AS image
FROM scans WHERE pixels IS NOT NULL AND len(pixels) = height * width
"""

REPEAT_EPOCHS = """
SELECT example_id, e::INT AS epoch
FROM examples, range(3) t(e) WHERE task = 'tumor'
"""

ASSIGN_BATCHES = """
WITH r AS (
  SELECT example_id, row_number() OVER (ORDER BY example_id) - 1 AS rk,
         count(*) OVER () AS n
  FROM examples WHERE task = 'tumor')
SELECT example_id, e::INT AS epoch, ((e * n + rk) // 64)::BIGINT AS batch_id
FROM r, range(3) t(e)
"""

BATCH_NORMALIZE = """
WITH x AS (
  SELECT example_id, source_file, unnest(features)::DOUBLE AS v,
         unnest(range(len(features))) AS pos
  FROM examples
  WHERE task = 'tumor' AND len(features) = 9 AND list_count(features) = 9
    AND len(list_filter(features, lambda f: isnan(f) OR isinf(f))) = 0),
s AS (SELECT source_file, pos, avg(v) AS m, var_pop(v) AS var FROM x GROUP BY ALL)
SELECT example_id, list((v - m) / sqrt(var + 0.001) ORDER BY pos) AS normalized
FROM x JOIN s USING (source_file, pos) GROUP BY example_id
"""

METRIC_LOG_REPORT = """
WITH e AS (
  SELECT run_id, step, CASE WHEN tag = 'loss_1' THEN 'loss' ELSE tag END AS tag, wall_time, value
  FROM metric_events),
k AS (
  SELECT run_id, step, tag, wall_time, value,
    row_number() OVER (PARTITION BY run_id, step, tag
                       ORDER BY wall_time DESC, isnan(value) DESC, value DESC) AS rn
  FROM e WHERE tag IN ('loss', 'train_accuracy', 'train_auc', 'validate_accuracy', 'validate_auc')),
s AS (
  SELECT run_id, step, max(wall_time) AS wall_time,
    max(value) FILTER (WHERE tag = 'loss') AS loss,
    max(value) FILTER (WHERE tag = 'train_accuracy') AS train_accuracy,
    max(value) FILTER (WHERE tag = 'train_auc') AS train_auc,
    max(value) FILTER (WHERE tag = 'validate_accuracy') AS validate_accuracy,
    max(value) FILTER (WHERE tag = 'validate_auc') AS validate_auc
  FROM k WHERE rn = 1 GROUP BY run_id, step)
SELECT run_id, step, wall_time::TIMESTAMP AS wall_time, loss, train_accuracy, train_auc,
  validate_accuracy, validate_auc,
  (epoch_us(wall_time) - epoch_us(lag(wall_time) OVER (PARTITION BY run_id ORDER BY step)))
    / 1e6 AS seconds_since_previous
FROM s
"""

PREVIEW_RECORD_FILES = """
WITH r AS (
  SELECT source_file, label, ids, "values",
         (row_number() OVER (PARTITION BY source_file ORDER BY example_id) - 1)::INT AS index
  FROM sparse_examples)
SELECT source_file, index, label,
  array_to_string(list_transform(range(1, least(len(ids), len("values")) + 1),
                  lambda i: ids[i]::VARCHAR || ':' || "values"[i]::VARCHAR), ' ') AS text
FROM r WHERE index < 10
"""
