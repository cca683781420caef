"""Test the CLI jobs end to end, from CSV extracts to scores. All records written here are synthetic."""

import json

import pandas as pd
import pytest

from cohortline.cli import main
from cohortline.models.linear import LinearModel
from cohortline.plans.cohort import build_scoring_features
from tests.helpers import collect_sorted_rows, run_reference_query


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, *args: str, **options: object):
        main(
            [command, *args, *(f"--{name}={value}" for name, value in options.items())]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def write_extracts(output_dir, **contents: str) -> dict:
    for name, text in contents.items():
        (output_dir / f"{name}.csv").write_bytes(text.encode("latin-1"))
    return {name: output_dir / f"{name}.csv" for name in contents}


def get_sample_extract_paths(data_dir: str) -> dict:
    return {
        name: f"{data_dir}/raw_{name}.parquet"
        for name in ("individual", "timeseries", "gkdetails")
    }


@pytest.mark.parametrize(
    ("plan_key", "visit_key", "volume"),
    [("Plan_ID", "srs_id", 2.0), ("gk_count", "GK Count", 2.0), ("x", "y", 1.0)],
)
def test_standard_etl_maps_external_csv_headers_to_canonical_schema(
    spark, run, tmp_path, plan_key, visit_key, volume
):
    paths = write_extracts(
        tmp_path,
        individual=" MRN ,Age,primary_histology,days_to_death\n007,61 y,mélanome,200\n",
        timeseries=f"subject_id,{visit_key},days_from_srs,rn_grade,KPS,Target Volume Largest\n"
        "007,1,-3,,80%,1\n007,2,90,2,NA,2\n",
        gkdetails=f"patient_id,{plan_key},dose_margin,max_target_volume_cc\n007,2,18 Gy,5\n",
    )
    for _ in range(2):
        assert run("etl", **paths, output=tmp_path) == {
            "events": 2,
            "patients": 1,
            "plans_enriched": 1,
        }
    patients, plans = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("patients", "plans_enriched")
    )
    assert collect_sorted_rows(patients.drop("line_no")) == [
        ("007", 61, "mélanome", None, 200, None, None, 1, 1, 80)
    ]
    plan_columns = (
        "margin_dose",
        "largest_target_volume_cc",
        "largest_target_volume_cc_ts",
        "label_rn_180d",
        "kps_pre_gk",
    )
    assert collect_sorted_rows(plans, *plan_columns) == [(18, 5, volume, 1, 80)]
    mapping = json.loads((tmp_path / "column_mapping.json").read_text())
    assert (
        mapping["individual"]["patient_identifier"],
        mapping["individual"]["total_fu_time"],
    ) == (" MRN ", None)


def test_empty_csv_files_produce_empty_tables_with_standard_schema(
    spark, run, tmp_path
):
    paths = write_extracts(tmp_path, individual="", timeseries="", gkdetails="")
    assert set(run("etl", **paths, output=tmp_path).values()) == {0}
    assert len(spark.read.parquet(f"{tmp_path}/patients.parquet").columns) == 11


def test_wide_etl_allows_missing_measures_but_requires_id_columns(run, tmp_path):
    paths = write_extracts(
        tmp_path,
        individual="patient_identifier\n1\n1\n",
        timeseries="gk_id\n5\n",
        gkdetails="patient_identifier,gk_id,gtvpiv\n1,5,2\n",
    )
    report = run("etl-wide", **paths, output=tmp_path)
    assert (report["n_patients"], report["plans_cols"]) == (
        1,
        ["line_no", "patient_identifier", "gk_id", "piv_cc"],
    )
    with pytest.raises(ValueError, match="timeseries table has no column gk_id"):
        run(
            "etl-wide",
            **paths | write_extracts(tmp_path, timeseries="kps\n90\n"),
            output=tmp_path,
        )


@pytest.mark.parametrize(
    "command", [["train-extended"], ["train-boosted", "--rounds", "8", "16"]]
)
def test_scoring_reproduces_training_predictions(run, small_data, tmp_path, command):
    run("etl", **get_sample_extract_paths(small_data), output=tmp_path)
    patients_path = tmp_path / "patients.parquet"
    plans_path = tmp_path / "plans_enriched.parquet"
    model_dir = tmp_path / "model"
    assert (
        run(
            *command,
            patients=patients_path,
            plans=plans_path,
            output=model_dir,
            label="label_os_180d",
        )["label_used"]
        == "label_os_180d"
    )
    run(
        "score-records",
        model=model_dir,
        records=patients_path,
        plans=plans_path,
        output=tmp_path,
    )
    joined_pdf = pd.read_parquet(model_dir / "predictions.parquet").merge(
        pd.read_parquet(tmp_path / "scores.parquet"), on="line_no"
    )
    assert len(joined_pdf) and list(joined_pdf.probability) == pytest.approx(
        list(joined_pdf.final_prob)
    )


def test_scores_curves_from_term_table_and_trained_model(
    spark, run, small_data, tmp_path
):
    run("etl-wide", **get_sample_extract_paths(small_data), output=tmp_path)
    table_paths = {
        "patients": tmp_path / "patients.parquet",
        "plans": tmp_path / "plans_enriched.parquet",
    }
    run("train-hazard", patients=table_paths["patients"], output=tmp_path / "model")
    for model_path in (f"{small_data}/model_terms.parquet", tmp_path / "model"):
        run("score-curves", model=model_path, **table_paths, output=tmp_path)
        curves = [
            curve.asDict() for curve in spark.read.json(f"{tmp_path}/curves").collect()
        ]
        assert len(curves) == len(run_reference_query("cohort_patients", small_data))
        assert (
            run("show-curve", curves[0]["patient_id"], model=model_path, **table_paths)
            == curves[0]
        )
    with pytest.raises(LookupError):
        run(
            "show-curve", "0" + curves[0]["patient_id"], model=model_path, **table_paths
        )


def test_scores_risk_requests_from_model_directory(spark, run, small_data, tmp_path):
    run("etl", **get_sample_extract_paths(small_data), output=tmp_path)
    run(
        "train-baseline",
        patients=tmp_path / "patients.parquet",
        output=tmp_path / "models" / "os_365d",
    )
    (tmp_path / "models" / "os_180d").mkdir()
    (tmp_path / "models" / "os_180d" / "model.json").write_text(
        '{"kind": "boosted_trees"}'
    )
    requests_path = f"{small_data}/risk_requests.parquet"
    run(
        "score-risk-requests",
        models=tmp_path / "models",
        requests=requests_path,
        output=tmp_path,
    )
    scored_pdf = pd.read_parquet(tmp_path / "answers.parquet").query("status == 'ok'")
    assert (
        set(scored_pdf.model_name) == {"os_365d"}
        and scored_pdf.probability.nunique() > 20
    )


def test_query_command_writes_result_to_parquet(spark, run, small_data, tmp_path):
    run("query", "audit_join_keys", data=small_data, output=tmp_path)
    assert spark.read.parquet(f"{tmp_path}/audit_join_keys.parquet").count() == 3


def test_uploads_can_keep_all_session_measures(spark, run, small_data, tmp_path):
    run(
        "etl-uploads",
        "--all-measures",
        uploads=f"{small_data}/site_uploads.parquet",
        output=tmp_path,
    )
    assert (
        "mean_dose_largest"
        in spark.read.parquet(f"{tmp_path}/plans_enriched.parquet").columns
    )


def test_scoring_reuses_training_rollup_rule(spark, run, small_data, tmp_path):
    run("etl-wide", **get_sample_extract_paths(small_data), output=tmp_path)
    plans_pdf = pd.read_parquet(tmp_path / "plans_enriched.parquet")[
        ["line_no", "patient_identifier", "num_lobar_gk"]
    ]
    plans_pdf.rename(columns={"num_lobar_gk": "counted"}).to_parquet(
        tmp_path / "plans.parquet"
    )
    table_paths = {name: tmp_path / f"{name}.parquet" for name in ("patients", "plans")}
    run(
        "train-survival",
        "--rollup-rule",
        "substring",
        "--folds",
        "2",
        **table_paths,
        output=tmp_path / "model",
    )
    model = LinearModel.load(spark, f"{tmp_path}/model")
    features_df = build_scoring_features(
        *(spark.read.parquet(str(path)) for path in table_paths.values()), model
    )
    assert (
        model.rollup_rule == "substring"
        and features_df.where("counted_sum > 0").count() > 0
    )
