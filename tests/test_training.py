"""Test the training jobs against a reference solver run on features computed in DuckDB."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortline.models.linear import LinearModel, Term
from cohortline.plans import survival_training
from cohortline.plans.curated import build_standard_tables, build_wide_tables
from cohortline.queries import inputs
from tests.helpers import run_reference_query

CATEGORICAL_FEATURES = ["primary_histology", "extracranial_disease"]
PERIOD_FEATURES = ["age", "extracranial_disease", "kps_pre_gk", "interval_months"]


def query_to_pandas(query_name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_query(query_name, data_dir).to_pandas()


def read_json(path: Path) -> dict:
    return json.loads(path.read_text())


def select_usable_features(pdf: pd.DataFrame, candidates: list[str]) -> list[str]:
    return [
        name
        for name in candidates
        if pdf[name].notna().mean() >= 0.05 and pdf[name].nunique() > 1
    ]


def load_person_periods(data_dir: str) -> tuple[pd.DataFrame, list[str]]:
    pdf = query_to_pandas("expand_person_period", data_dir).merge(
        query_to_pandas("rollup_by_name", data_dir), how="left"
    )
    return pdf, select_usable_features(
        pdf,
        [name for name in pdf if name not in ("patient_identifier", "horizon_m", "y")],
    )


def load_numeric_features(data_dir: str) -> pd.DataFrame:
    long_pdf = query_to_pandas("design_matrix", data_dir)
    return long_pdf[~long_pdf.feature.isin(CATEGORICAL_FEATURES)].pivot(
        index="line_no", columns="feature", values="value"
    )


def test_survival_features_exclude_outcomes_and_interval_not_in_model(spark, tmp_path):
    patients_df = spark.range(200).selectExpr(
        "id AS line_no",
        "id AS patient_identifier",
        "60D AS age",
        "id * 4D AS days_to_death_from_gk",
        "900D AS total_fu_time",
        "id * 5D AS days_to_death_from_diagnosis",
        "id % 2 AS subseq_wbrt",
    )
    assert survival_training.train_hazard_model(
        patients_df, str(tmp_path)
    ).features == ["age", "interval_months"]
    age_only_metrics = survival_training.reevaluate_survival_model(
        LinearModel((Term("age"),)), patients_df, None, str(tmp_path)
    )
    assert age_only_metrics["auc_oof"] == pytest.approx(0.5, abs=0.1)
