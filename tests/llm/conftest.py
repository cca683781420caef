"""Fixtures for small corpora of edge-case rows."""

import subprocess
import sys
from random import Random

import pytest
from hypothesis import settings
from pyspark.serializers import CloudPickleSerializer

from tests.llm.samples import generate_edge_case_rows, documents

settings.register_profile("corpus", deadline=None, database=None)
settings.load_profile("corpus")

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys, pyspark.core.broadcast
sys.modules["cohortline"], pyspark.core.broadcast._from_id = None, int
while sys.stdin.buffer.peek():
    pickle.load(sys.stdin.buffer)
"""


@pytest.fixture(scope="package", autouse=True)
def tasks_carry_their_code():
    """Check that every serialized task closure can be unpickled on an executor without the package installed."""
    payloads = set()
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, command):
        payloads.add(pickled := original_dumps(serializer, command))
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", capture_dumps)
        yield
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=b"".join(payloads),
        check=True,
        timeout=120,
    )


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return generate_edge_case_rows(Random(3))


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    """The edge-case rows, plus columns whose names collide with the operators' intermediate and output columns."""
    colliding_cols = (
        "id",
        "variant",
        "body",
        "_0",
        "cut",
        "runs",
        "masks",
        "dropped",
        "N_Words",
        "removed",
        "score",
        "a.b",
    )
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    documents(spark, rows).selectExpr(
        "*", *(f"'own' AS `{name}`" for name in colliding_cols)
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables use the same join strategies as large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
