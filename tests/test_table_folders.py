"""Tables stored as folders of part files, sparse requests and rejected rows."""

import json

import pytest

from quiver.operators import prepare
from quiver.plans.sparse_requests import coo_to_sparse, rejected_sparse_requests


def test_sparse_rows_match_a_plain_version(spark, sf001):
    expected, rejected, seen = {}, set(), set()
    for r in spark.read.parquet(sf001 + "/requests.parquet").collect():
        try:
            body = json.loads(r.body or "")
            lists = [body[k] for k in ("keys", "indexs", "ids", "values", "shape")]
        except (ValueError, KeyError):
            continue
        keys, at, ids, values, shape = lists
        if len({len(at), len(ids), len(values)}) > 1 or any(not 0 <= i < shape[0] for i, _ in at):
            rejected.add(r.request_id)
            continue
        for row in range(shape[0]):
            mine = sorted((p, i, v) for (x, p), i, v in zip(at, ids, values) if x == row)
            expected[r.request_id, row] = (
                keys[row] if row < len(keys) else None, [i for _, i, _ in mine], [float(v) for *_, v in mine])
    got = coo_to_sparse(spark, sf001).collect()
    assert {(r.request_id, r.row_index): (r.key, r.ids, r.values) for r in got} == expected and len(got) == len(expected)
    assert {r.request_id for r in rejected_sparse_requests(spark, sf001).collect()} == rejected


def test_validation_can_fail_the_job(spark):
    rows = spark.createDataFrame([(1, "flower", [1.0] * 4, 9)], "example_id bigint, task string, features array<float>, label bigint")
    assert prepare.validate(rows).count() == 1
    with pytest.raises(Exception, match="rejected example 1"):
        prepare.validate(rows, fail=True).count()
