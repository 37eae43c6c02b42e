import pytest
from hypothesis import HealthCheck, settings

from shelfscope.session import build_session
from shelfscope.sources.tables import ITEM_SCHEMA, rows_source
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import large_input_behavior

# Every example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with a non-UTC zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with large_input_behavior(spark):
        yield


@pytest.fixture(scope="session")
def table(spark):
    """Create a DataFrame from tuples. The default schema is (id, brand, colors, date_added)."""
    return lambda rows, schema=ITEM_SCHEMA: rows_source(spark, rows, schema)


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)
