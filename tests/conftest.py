import os
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from creditloom.operators.joins import HOT_KEYS_SETTING
from creditloom.session import local_session
from creditloom.sources.exports import with_payment_names
from creditloom.sources.tables import TABLE_TYPES, local_table
from creditloom.workspace import MIN_ROWS_PER_TASK_SETTING
from tests.odd_tables import write_models, write_edge_case_tables, write_table

LARGE_TABLE_SETTINGS = {
    MIN_ROWS_PER_TASK_SETTING: "2",
    HOT_KEYS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with task retries. Its time zone has DST and a half-hour offset, which must not affect results."""
    settings = {
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = local_session(4, settings, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_as_if_large(spark):
    """A separate session with the ``as_if_large`` settings always applied."""
    session = spark.newSession()
    for key, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_TYPES:
        write_table(data_dir, name, [])
    write_models(data_dir)
    return str(data_dir)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: local_table(spark, rows, schema)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session config."""

    @contextmanager
    def override_conf(overrides):
        previous_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    """Force the large-table code paths on small inputs: many range partitions, shuffle joins and non-hot keys."""
    with settings(LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def six_payments(table):
    """Six payments from three customers, built with the column names of an export header."""
    schema = (
        "TransactionId bigint, CustomerId bigint, Amount bigint, TransactionStartTime string, CurrencyCode string, "
        "CountryCode string, ProductCategory string, ChannelId string, PricingStrategy string"
    )
    rows = [
        (1, 101, 100, "2025-12-01 10:00:00", "USD", "US", "A", "Online", "Standard"),
        (2, 101, 150, "2025-12-01 12:00:00", "USD", "US", "B", "Offline", "Premium"),
        (3, 102, 200, "2025-12-02 09:30:00", "EUR", "DE", "A", "Online", "Standard"),
        (4, 102, 300, "2025-12-02 15:45:00", "EUR", "DE", "B", "Offline", "Premium"),
        (5, 102, 250, "2025-12-03 11:20:00", "EUR", "DE", "C", "Online", "Standard"),
        (6, 103, 400, "2025-12-03 08:00:00", "GBP", "UK", "A", "Online", "Standard"),
    ]
    return with_payment_names(table(schema, rows))
