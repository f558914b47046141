import glob
import os
import tempfile

import duckdb
import pytest

from clickstream.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    checkpoint = tempfile.mkdtemp(prefix="clickstream-test-ckpt-")
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


def most_shuffled(df) -> int:
    """The most rows that one exchange wrote when ``df`` was collected."""
    def most(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return most(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return most(plan.plan())
        written = plan.metrics().get("shuffleRecordsWritten")
        below = [most(plan.children().apply(i)) for i in range(plan.children().size())]
        return max([written.get().value() if written.isDefined() else 0, *below])

    return most(df._jdf.queryExecution().executedPlan())


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows):
    return sorted(repr(tuple(normalise(v) for v in row)) for row in rows)
