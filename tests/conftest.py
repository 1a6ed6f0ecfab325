from __future__ import annotations

import tempfile

import pytest

from basketcast.session import CHECKPOINT_KEY, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.conf.get(CHECKPOINT_KEY, None):
        session.conf.set(CHECKPOINT_KEY, tempfile.mkdtemp(prefix="basketcast-test-"))
    # Small buckets, so that every ranking runs its multi-bucket path in the tests.
    session.conf.set("spark.basketcast.rowsPerRange", "700")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="basketcast-case-")
