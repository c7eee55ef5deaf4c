import gzip
import os
import shutil
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.rows import DAY_1, DAY_3, THREE_DAY_LOG_LINES, write_tables
from trawlwatch import cli
from trawlwatch.runtime import create_spark_session
from trawlwatch.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries a failed task once.

    The time zone is deliberately far from UTC: no result may depend on the session time zone.
    """
    session = create_spark_session(
        "trawlwatch-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def start_ahead(request):
    """Submit a module's selected test cases to a thread pool, as small Spark jobs mostly wait."""
    pool = ThreadPoolExecutor(6)

    def submit_cases(run_case: Callable, *param_names: str) -> dict[tuple, Future]:
        cases = [
            tuple(item.callspec.params[name] for name in param_names)
            for item in request.session.items
            if item.module is request.module
        ]
        return {case: pool.submit(run_case, *case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_count(spark):
    """Provide a function that returns the number of Spark jobs the test has run so far."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def finished_run(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse by running the CLI over three days, from a gzipped log to manifests."""
    run_dir = tmp_path_factory.mktemp("run")
    (run_dir / "access.log.gz").write_bytes(
        gzip.compress("\n".join(THREE_DAY_LOG_LINES).encode())
    )
    (run_dir / "hosts.csv").write_text(
        "client,hostname,alias_list\n192.0.2.9,host.example,[]\n"
    )
    warehouse_args = ["--warehouse", str(run_dir / "warehouse")]
    date_args = ["--start-date", str(DAY_1), "--end-date", str(DAY_3)]
    assert (
        cli.main(
            ["ingest", *warehouse_args, "--logs", str(run_dir / "access.log.gz")], spark
        )
        == 0
    )
    assert (
        cli.main(
            [
                "run",
                *warehouse_args,
                "--hostnames",
                str(run_dir / "hosts.csv"),
                *date_args,
            ],
            spark,
        )
        == 0
    )
    return Warehouse(spark, warehouse_args[1])


@pytest.fixture
def copied_run(finished_run, warehouse) -> Warehouse:
    shutil.copytree(finished_run.root, warehouse.root)
    return warehouse


@pytest.fixture
def set_conf(spark):
    """Override Spark settings for one test. Use only for keys the session leaves at default."""
    overridden_keys = []

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)
