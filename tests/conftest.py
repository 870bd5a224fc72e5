"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from tickerflow.session import build_session

LANDED = ("news_raw", "landed_payloads", "quote_polls", "daily_bars", "stock_ratings", "analyst_snapshots",
          "filings", "impact_replies", "news_pages", "tickers", "publishers", "lexicon")


def data_root() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app="tickerflow-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")
