"""Shared fixtures: one local Spark session, the stored test tables and a
DuckDB connection over the same tables for reference SQL."""

import os

import duckdb
import pytest

from parkline.session import local_session

TABLES = ("accounts", "attractions", "sessions", "bookings", "booking_requests",
          "attraction_forms", "session_forms", "request_log", "corpus_files",
          "file_listing", "file_versions")


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def duck_for(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
