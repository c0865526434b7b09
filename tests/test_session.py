"""Tests for SparkSession configuration handling."""

import pytest

from tariffloom import session
from tariffloom.operators.relational import get_parallelism

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def own_session(spark):
    return spark.newSession()


def test_recommended_settings_do_not_override_startup_config(own_session, monkeypatch):
    initial_partitions = own_session.conf.get(SHUFFLE_PARTITIONS_KEY)
    monkeypatch.setitem(session.RECOMMENDED_SETTINGS, SHUFFLE_PARTITIONS_KEY, "999")

    session.apply_recommended_settings(own_session)
    assert own_session.conf.get(SHUFFLE_PARTITIONS_KEY) == initial_partitions
    assert own_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_local_parallelism_defaults_to_core_count_unless_configured_higher(own_session):
    own_session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert get_parallelism(own_session) == own_session.sparkContext.defaultParallelism

    own_session.conf.set(SHUFFLE_PARTITIONS_KEY, "5000")
    assert get_parallelism(own_session) == 5000
