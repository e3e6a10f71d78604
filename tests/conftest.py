import os
from pathlib import Path

import pytest

from quaylake.session import local_session

LAKE_TABLES = ["stops", "routes", "trips", "stop_times", "agency", "calendar", "calendar_dates",
               "archives", "portal_listing", "regional_stops", "regional_stop_times", "regional_trips",
               "regional_calendar", "regional_calendar_dates"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    return local_session(8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def lake_dir():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return str(data_root() / "odd")


def duckdb_rows(lake: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in LAKE_TABLES:
        path = Path(lake) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), 9)
    return value


def as_multiset(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
