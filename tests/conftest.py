"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os

import pytest

from rosterlab.session import build_session, checkpoint_dir


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app="rosterlab-tests")
    checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def root_mid() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def root_odd() -> str:
    return os.path.join(data_dir(), "odd")
