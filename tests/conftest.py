"""Shared fixtures: one local Spark session, the test tables, a DuckDB comparer."""

from __future__ import annotations

import os
import uuid

import duckdb
import pytest

from eventlens.session import build_session, checkpoint_root

TABLES = ["user_behavior", "behavior_feed", "access_log", "marketing_events", "ad_clicks",
          "login_events", "order_events", "receipt_events", "landing_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    session = build_session("eventlens-tests", master="local[4]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    try:
        checkpoint_root(session)
    except RuntimeError:
        session.sparkContext.setCheckpointDir(f"/tmp/eventlens-tests-{uuid.uuid4().hex}")
    yield session
    session.stop()


@pytest.fixture()
def state_dir(spark):
    """A folder under the session's checkpoint root used by one test only."""
    return f"{checkpoint_root(spark)}/eventlens-tests/{uuid.uuid4().hex}"


def duck_for(data_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET memory_limit = '6GB'")
    con.execute("SET threads = 4")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def assert_same_rows(spark, df, sql: str, data_dir: str, tmp_path, tables=TABLES) -> int:
    """Spark result and DuckDB SQL hold the same multiset of rows (doubles to 1e-9)."""
    out = str(tmp_path / f"out-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(out)
    con = duck_for(data_dir, tables)
    con.execute(f"CREATE VIEW expected AS {sql}")
    con.execute(f"CREATE VIEW actual AS SELECT * FROM read_parquet('{out}/*.parquet')")
    cols = con.execute("DESCRIBE actual").fetchall()
    exp_cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    assert [c[0] for c in cols] == exp_cols, (cols, exp_cols)

    def norm(view: str) -> str:
        parts = []
        for name, typ, *_ in cols:
            if typ == "DOUBLE":
                parts.append(f"round({name}, 9) AS {name}")
            elif typ.startswith("TIMESTAMP"):
                parts.append(f"{name}::TIMESTAMP AS {name}")
            else:
                parts.append(name)
        return f"SELECT {', '.join(parts)} FROM {view}"

    def digest(view: str):
        row = f"hash(struct_pack({', '.join(f'c{i} := {c}' for i, c in enumerate(exp_cols))}))"
        return con.execute(
            f"SELECT count(*), sum({row}::HUGEINT), sum(({row} >> 21)::HUGEINT * ({row} % 1000003)::HUGEINT) "
            f"FROM ({norm(view)})").fetchall()[0]

    act, exp = digest("actual"), digest("expected")
    if act != exp and max(act[0], exp[0]) < 2_000_000:
        missing = con.execute(f"SELECT * FROM ({norm('expected')} EXCEPT ALL {norm('actual')}) LIMIT 5").fetchall()
        extra = con.execute(f"SELECT * FROM ({norm('actual')} EXCEPT ALL {norm('expected')}) LIMIT 5").fetchall()
        raise AssertionError(f"rows differ: {act[0]} vs {exp[0]}; missing {missing}; extra {extra}")
    assert act == exp, (act, exp)
    return act[0]
