import numpy as np
import pytest
from quiver.plans import evaluation, evaluation_sql as sql
from tests.oracle import assert_same


def test_accuracy_by_step(spark, sf01):
    assert_same(evaluation.accuracy_by_step(spark, sf01), sql.ACCURACY_BY_STEP, sf01)


def test_sparse_cross_entropy(spark, sf01):
    assert_same(evaluation.sparse_cross_entropy(spark, sf01), sql.SPARSE_CROSS_ENTROPY, sf01)


def test_cross_entropy_equals_sparse(spark, sf01):
    assert_same(evaluation.cross_entropy(spark, sf01), sql.CROSS_ENTROPY, sf01)


def test_softmax_predict(spark, sf01):
    assert_same(evaluation.softmax_predict(spark, sf01), sql.SOFTMAX_PREDICT, sf01)


def test_hard_label_auc(spark, sf01):
    assert_same(evaluation.hard_label_auc(spark, sf01), sql.HARD_LABEL_AUC, sf01)


def test_roc_auc(spark, sf01):
    assert_same(evaluation.roc_auc(spark, sf01), sql.ROC_AUC, sf01)


def test_roc_curve(spark, sf001):
    assert_same(evaluation.roc_curve(spark, sf001), sql.ROC_CURVE, sf001)


def test_bucketed_auc(spark, sf001):
    assert_same(evaluation.bucketed_auc(spark, sf001), sql.BUCKETED_AUC, sf001)


def test_approx_auc_close_to_exact(spark, sf01):
    approx = {(r.run_id, r.step): r.auc for r in evaluation.approx_roc_auc(spark, sf01).collect()}
    exact = {(r.run_id, r.step): r.auc for r in evaluation.roc_auc(spark, sf01).collect()
             if r.auc is not None}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.02 * v


def test_top_classes_tie_order(spark, tmp_path):
    import math
    logits = [math.log(p) for p in (0.4, 0.4, 0.1, 0.05, 0.05)]
    df = spark.createDataFrame([("r", 1, 7, 0, logits)],
                               "run_id string, step long, example_id long, label long, "
                               "logits array<double>")
    df.write.parquet(str(tmp_path / "eval_outputs.parquet"))
    rows = evaluation.top_classes(spark, str(tmp_path)).orderBy("rank").collect()
    assert [r.class_id for r in rows] == [1, 0, 2]


def plain_auc(scores, labels):
    pos, neg = scores[labels == 1], scores[labels == 0]
    return ((pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2) / (len(pos) * len(neg))
