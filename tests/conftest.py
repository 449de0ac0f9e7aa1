"""Shared fixtures for the Spark session and test data directories."""

import pytest

from quillprint.session import build_session
from tests import made_up
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs hundreds of tiny jobs, so cache generated code and skip verbose plan descriptions.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("quillprint tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def wordless_tables(tmp_path_factory):
    """Write tables with one cohort author whose reviews have no text or star rating; all other tables are empty."""
    reviews = [
        {"review_id": review_id, "reviewer_id": "silent"} for review_id in range(200)
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("wordless"), reviews=reviews)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "wordless", "empty"])
def any_tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
