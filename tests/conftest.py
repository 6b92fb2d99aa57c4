"""Shared fixtures: one local Spark session and scratch folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from partsledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="partsledger-tests-")
    session = build_session("local[8]", app_name="partsledger-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="partsledger-run-")
