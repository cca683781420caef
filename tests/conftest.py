"""Shared fixtures: a local Spark session and the test data directories."""

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from cohortline.session import CHECKPOINT_SETTING, build_session
from cohortline.sources.tables import SCHEMAS, table_path
from tests.helpers import UNSCALABLE_PLAN_PATTERN, get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session", autouse=True)
def plans_that_scale():
    """Fail any test that checkpoints or writes a DataFrame with an unscalable physical plan."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            plan = get_physical_plan(
                target._df if isinstance(target, DataFrameWriter) else target
            )
            assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        for name in ("parquet", "json", "csv", "text"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    """The small dataset with extra nulls, duplicate rows and skew: one patient has a third of the visits and plans."""
    data_dir = tmp_path_factory.mktemp("awkward")
    rng = Random(7)
    for name in ("raw_individual", "raw_timeseries", "raw_gkdetails", *SCHEMAS):
        source = pq.read_table(table_path(small_data, name))
        rows = source.to_pylist()
        if name.startswith("raw_"):
            max_line_no = max(row["line_no"] for row in rows)
            rows += [
                {**row, "line_no": max_line_no + 1 + i}
                for i, row in enumerate(rows[::9])
            ]
            hot_patient = pq.read_table(table_path(small_data, "raw_individual"))[
                "patient_identifier"
            ][0].as_py()
            for row in rows:
                if name != "raw_individual" and rng.random() < 1 / 3:
                    row["patient_identifier"] = hot_patient
                row.update(
                    {
                        column: None
                        for column in source.column_names[2:]
                        if rng.random() < 0.04
                    }
                )
        elif name.endswith(("requests", "lookups", "scores", "trials")):
            rows += rows[::5] + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory) -> str:
    """A dataset in which every table is empty except for the deployed models in ``model_terms``."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("raw_individual", "raw_timeseries", "raw_gkdetails", *SCHEMAS):
        source = pq.read_table(table_path(small_data, name))
        pq.write_table(
            source if name == "model_terms" else source[:0],
            table_path(str(data_dir), name),
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a check concurrently for each selected test ``name`` in a module; one small query leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:

        def submit_checks(check: Callable[[str], object]) -> dict[str, Future]:
            test_params = [
                item.callspec.params
                for item in request.session.items
                if item.module is request.module
            ]
            return {
                params["name"]: pool.submit(check, params["name"])
                for params in test_params
                if "name" in params
            }

        yield submit_checks
        pool.shutdown(cancel_futures=True)
