import math
import os
import tempfile

import pytest

from larder.session import build_session

TABLES = ("dish", "menu", "menu_page", "menu_item", "business", "user_raw", "review")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="larder-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


def duckdb_rows(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def rows_match(got, want) -> bool:
    """Same multiset of rows, floats equal to a relative 1e-9."""
    if len(got) != len(want):
        return False
    for a, b in zip(got, want):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def assert_same_rows(df, sql, root):
    """The DataFrame holds the same multiset of rows as the SQL."""
    got = normalised(tuple(r) for r in df.collect())
    want = normalised(duckdb_rows(sql, root))
    assert len(got) == len(want), (len(got), len(want))
    assert rows_match(got, want), (set(got) ^ set(want))
