import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from matchlake.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_dataset
from tests.support.settings import MANY_PARTITIONS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    configure(MANY_PARTITIONS)


@pytest.fixture
def writes_reading(monkeypatch):
    """Return a function that counts the Parquet writes that read a table, excluding subqueries."""
    write_inputs = []
    original_write = DataFrameWriter.parquet

    def tracked_write(writer, *args, **options):
        write_inputs.append(" ".join(writer._df.inputFiles()))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", tracked_write)
    return lambda table: sum(f"{table}.parquet" in files for files in write_inputs)
