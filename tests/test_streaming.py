"""Streams: restart safety and agreement with batch computations."""

import os

import pytest
from quiver.streaming import online_update


def test_online_update_commits_each_batch_once(spark, sf001, tmp_path):
    out = str(tmp_path / "online")
    a = sorted(online_update.online_update_stream(spark, sf001, out).collect())
    b = sorted(online_update.online_update_stream(spark, sf001, out).collect())
    assert a == b and len(a) == 20
