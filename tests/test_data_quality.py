"""Example copies, request drift and run rankings against plain versions."""

import json
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quiver.plans import data_quality, model_choice

SIZES = {"tumor": (9, 2), "flower": (4, 3)}


def vectors(data_dir):
    """(example_id, task, features, label) of examples whose features fit their task."""
    ex = pd.read_parquet(f"{data_dir}/examples.parquet")
    for r in ex.itertuples():
        if r.task in SIZES and len(r.features) == SIZES[r.task][0]:
            if all(x is not None and np.isfinite(x) for x in r.features):
                yield r.example_id, r.task, tuple(float(x) + 0.0 for x in r.features), r.label


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_deduplicate_examples(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for i, task, features, label in vectors(data_dir):
        if label is not None and 0 <= label < SIZES[task][1]:
            groups[task, features].append((i, int(label)))
    expected = set()
    for (task, features), rows in groups.items():
        counts = Counter(label for _, label in rows)
        label = min(counts, key=lambda c: (-counts[c], c))
        held = {i % 10 == 0 for i, _ in rows}
        expected.add((min(i for i, c in rows if c == label), task, features, label, len(rows),
                      len(rows) - counts[label], len(held) == 2))
    got = data_quality.deduplicate_examples(spark, data_dir).collect()
    assert len(got) == len(expected)
    assert {(r.example_id, r.task, tuple(x + 0.0 for x in r.features), *r[3:]) for r in got} == expected


def test_serving_drift_report(spark, sf001):
    def refuse(name):
        raise ValueError(name)

    sides = {t: ([], []) for t in SIZES}
    for _, task, features, _ in vectors(sf001):
        sides[task][0].append(features)
    for r in pd.read_parquet(f"{sf001}/requests.parquet").drop_duplicates("request_id").itertuples():
        task = r.model_name.split("_")[0]
        if task not in sides or "_" not in r.model_name:
            continue
        try:
            lists = json.loads(r.body, parse_constant=refuse).get("features")
        except (TypeError, ValueError):
            continue
        for v in lists or []:
            if isinstance(v, list) and len(v) == SIZES[task][0] and all(type(x) in (int, float) for x in v):
                sides[task][1].append(tuple(float(np.float32(x)) for x in v))
    got = data_quality.serving_drift_report(spark, sf001).collect()
    assert len(got) == 13
    for r in got:
        a, b = (np.array(s)[:, r.position] for s in sides[r.task])
        every = np.union1d(a, b)
        distance = max(abs((a <= v).mean() - (b <= v).mean()) for v in every)
        assert (r.trained, r.requested) == (len(a), len(b))
        assert np.allclose([r.train_mean, r.request_mean, r.distance], [a.mean(), b.mean(), distance])


def test_rank_training_runs(spark, tmp_path):
    # Made up for the test: logged values of a few runs, with a repeated step and values that are not finite.
    nan, inf = float("nan"), float("inf")
    rows = [("a/1", 1, 10, "validate_auc", 0.8), ("a/1", 2, 10, "validate_auc", 0.6), ("a/1", 3, 20, "validate_auc", 0.7),
            ("a/1", 4, 30, "validate_auc", 0.7), ("a/1", 5, 40, "loss", 0.1), ("a/2", 1, 10, "validate_auc", 0.7),
            ("a/3", 1, 10, "validate_auc", 0.5), ("a/4", 1, 50, "validate_auc", nan),
            ("b", 1, 10, "loss_1", 2.0), ("b", 1, 20, "loss", 1.0), ("b", 1, 20, "loss_1", nan), ("b/x", 1, 5, "loss", inf)]
    log = spark.createDataFrame(rows, "run_id string, wall_time long, step long, tag string, value double")
    log.withColumn("wall_time", F.timestamp_seconds("wall_time")).write.parquet(f"{tmp_path}/metric_events.parquet")
    got = {tuple(r) for r in model_choice.rank_training_runs(spark, str(tmp_path)).collect()}
    assert got == {
        ("a/1", "a", "validate_auc", 20, 0.7, 40, 1), ("a/2", "a", "validate_auc", 10, 0.7, 10, 1),
        ("a/3", "a", "validate_auc", 10, 0.5, 10, 3), ("a/4", "a", "validate_auc", None, None, 50, None),
        ("b", "b", "loss", 10, 2.0, 20, 1), ("b/x", "b", "loss", None, None, 5, None)}
