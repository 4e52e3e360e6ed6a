import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from wardstat.session import build_session

    checkpoint = tempfile.mkdtemp(prefix="wardstat-test-")
    session = build_session("local[4]", app_name="wardstat-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": checkpoint,
        "spark.sql.warehouse.dir": os.path.join(checkpoint, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb

    def make(data_dir):
        con = duckdb.connect()
        for name in ("encounter_extract", "id_mapping_lines", "specialty_groups", "profile_baseline"):
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return con

    return make
