"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import pytest

from passlane.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", "passlane-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base / "checkpoints"),
        "spark.sql.warehouse.dir": str(base / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
