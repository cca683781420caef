"""Test that joins preserve rows and spread a hot key (a third of the table) across multiple tasks."""

import pytest
from cohortline.operators import joins
from cohortline.operators.categories import encode_categories, fit_vocabulary
from cohortline.operators.joins import Salt, fanout_join, left_join, semi_join
from cohortline.operators.subjects import look_up
from cohortline.queries import curation
from tests.helpers import (
    get_executed_plan,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_df,
)

# Simulate a large join with a few megabytes of data: disable auto-broadcast and lower the skew thresholds.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def test_null_keys_never_match_and_conflicting_columns_are_suffixed(spark):
    left_df = create_df(spark, "dose INT, id INT", [(1, 1), (2, None), (3, 3)])
    right_df = create_df(spark, "id INT, dose INT", [(1, 10), (1, 11), (None, 12)])
    joined_df = left_join(left_df, right_df, ["id"], "_ts")
    assert joined_df.columns == ["dose", "id", "dose_ts"]
    assert collect_sorted_rows(joined_df) == [
        (1, 1, 10),
        (1, 1, 11),
        (2, None, None),
        (3, 3, None),
    ]
    assert collect_sorted_rows(semi_join(left_df, right_df, ["id"])) == [(1, 1)]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_splits_hot_left_key_between_aggregations(spark, hot_key):
    plans = spark.range(0, 150_000, 1, 8).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, nullif(id, 1)) AS patient", "xxhash64(id) AS dose"
    )
    with settings(spark, LARGE_JOIN_CONF):
        joined_df = left_join(plans, plans.groupBy("patient").count(), ["patient"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("patient").max("dose", "count")
        )


@pytest.fixture
def salting(monkeypatch):
    """Enable salting for tables of any size and treat a key with three rows as hot."""
    monkeypatch.setattr(joins, "SALTING_FROM_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 2)


def test_hot_key_is_distributed_across_salt_buckets(spark, salting):
    visits = spark.range(300).selectExpr(
        "id AS line", "IF(id % 3 = 0, -1, id) AS session"
    )
    salt = Salt.of(visits, ["session"])
    assert (
        max(
            size
            for *_, size in salt.deal(visits, "line")
            .groupBy(salt.join_keys)
            .count()
            .collect()
        )
        < 10
    )


def test_salting_hot_right_key_matches_unsalted_join(spark, salting):
    visits = spark.range(300).selectExpr(
        "id AS line",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 9 THEN id % 80 END AS session",
    )
    plans = create_df(
        spark, "plan INT, session BIGINT", [(1, 7), (2, 7), (3, 8), (4, None), (5, 999)]
    )
    salted_df = fanout_join(plans, visits, ["session"], "line")
    assert "_slice" in get_executed_plan(salted_df)
    assert salted_df.columns == ["plan", "session", "line"]
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        plans.join(visits, "session", "left"), *salted_df.columns
    )


def test_salting_both_sides_matches_unsalted_join(spark, salting):
    plans = spark.range(40).selectExpr(
        "id AS plan", "nullif(least(id % 9, 5), 1) AS session"
    )
    visits = spark.range(30).selectExpr(
        "id AS line", "IF(id < 20, 5, id % 2 * 3) AS session"
    )
    salted_df = fanout_join(plans, visits, ["session"], "line", left_id="plan")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        plans.join(visits, "session", "left"), *salted_df.columns
    )


@pytest.mark.parametrize("hot_key", ["'7'", "NULL"])
def test_hot_key_does_not_skew_partitions(spark, salting, monkeypatch, hot_key):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    lookups = spark.range(12_000).selectExpr(
        "id AS lookup_id", f"IF(id % 3 = 0, {hot_key}, string(id)) AS patient_id"
    )
    patients = spark.range(12_000).selectExpr("id AS line", "string(id) AS patient_id")
    with settings(
        spark,
        {
            **LARGE_JOIN_CONF,
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        for joined_df in (
            fanout_join(lookups, patients, ["patient_id"], "line", left_id="lookup_id"),
            look_up(lookups, patients.toDF("line", "patient_identifier")),
            encode_categories(
                lookups,
                fit_vocabulary(lookups, ["patient_id"]),
                ["patient_id"],
                ["lookup_id"],
            ),
        ):
            assert (
                max(joined_df.rdd.glom().map(len).collect()) < 12_000 / 7
            ), get_physical_plan(joined_df)


def create_records_and_plans(spark, patient_id_expr: str):
    records = spark.range(0, 12_000, 1, 4).selectExpr(
        "id AS line_no", f"{patient_id_expr} AS patient_identifier", "1 AS label"
    )
    return records, spark.range(0, 24_000, 1, 4).selectExpr(
        "id DIV 2 AS patient_identifier", "sin(id) AS margin_dose"
    )


def test_rollup_of_salted_plans_prunes_label_source_columns(
    spark, awkward_data, salting
):
    physical_plan = get_physical_plan(curation.rollup_by_list(spark, awkward_data))
    assert (
        "_slice" in physical_plan
        and "ctcae_cns_necrosis" not in physical_plan
        and "time_from_gk_days" not in physical_plan
    )
