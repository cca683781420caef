"""Test CSV upload processing against Python's built-in CSV reader. The files created here are synthetic."""

from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortline.presets import ALIASES_BY_KIND, PATIENT_ALIASES, SESSION_MEASURES
from cohortline.queries import curation, ingest, inputs, live, validation
from tests.brute_force import auc, clean, read_csv_bytes
from tests.helpers import assert_same_rows, collect_sorted_rows

EDGE_CASE_BATCHES = [
    {"individual": b"", "timeseries": b"\n\r\n", "gkdetails": b"\xef\xbb\xbf"},
    {
        "individual": b"mrn,age",
        "gkdetails": b'mrn,margin_dose\r\n"a""b","1\n8"\r\n\r\n,\r\n""\r\n \r\n5" nail,"2"0,extra',
    },
    {
        "individual": '\N{BYTE ORDER MARK}"MRN", Age ,age,,NA,\xa0ÂGE\tX \n1,"61 y",62\n1,NA,3\n"NA",4'.encode(),
        "timeseries": "MRN,days_from_srs,rn_grade,kps,Num GK Targets\n1,7,2,70,1\n1,-7,,80,2\n1,-7,,90,3\né,,".encode(
            "latin-1"
        ),
        "gkdetails": "subject_id,gk_id\n1,5\né,6\n,7\n01,8".encode(),
    },
    {
        "timeseries": b"mrn,GK Count,rn_grade,target_volume_largest\n1,1,3,0.5\n1,1,,0.6\n1,2,,0.7\n1,,,0.8",
        "gkdetails": b"mrn,gk_count,target_volume_largest\n1,1,9\n1,1.0,9\n1,,9",
    },
    {
        "timeseries": b"gk_id,kps\n1,90",
        "gkdetails": b'gk_id,remarks\n1,"'
        + b'long "" ,\n' * 12_000
        + b'"\n2,"open, end',
    },
    {"imaging": b"mrn,kps\n1,90"},
    {
        "timeseries": f"gk_id,{','.join(header.upper() for (header,) in SESSION_MEASURES.values())}\n".encode()
        + ",".join(f"{number} Gy" for number in range(23)).encode(),
        "gkdetails": b"gk_id\nother\n0 Gy",
    },
]


class Upload(NamedTuple):
    file_id: int
    batch_id: int
    kind: str
    encoding: str
    header: list[str]
    records: list[list[str | None]]

    def places(self) -> dict[str, int]:
        columns = [cell.strip().lower() for cell in self.header]
        return {
            canonical: columns.index(
                next(alias for alias in aliases if alias in columns)
            )
            for canonical, aliases in ALIASES_BY_KIND.get(
                self.kind, PATIENT_ALIASES
            ).items()
            if set(aliases) & set(columns)
        }

    def join_places(self) -> dict[str, int]:
        columns = [cell.strip().lower().replace(" ", "_") for cell in self.header]
        join_columns = {"gk_count", "num_gk_targets", "target_volume_largest"} & set(
            columns
        )
        return {name: columns.index(name) for name in join_columns} | self.places()

    def named_records(self) -> list[dict]:
        column_indices = self.join_places()
        return [
            {
                "record_no": record_no,
                **{name: cells[index] for name, index in column_indices.items()},
            }
            for record_no, cells in enumerate(self.records, 1)
        ]


@pytest.fixture(scope="module")
def folder(sample_data, tmp_path_factory):
    sample = pq.read_table(f"{sample_data}/site_uploads.parquet")
    files = [
        (batch_no, *file)
        for batch_no, batch in enumerate(EDGE_CASE_BATCHES, 1)
        for file in batch.items()
    ]
    edge_cases = [
        dict(
            zip(
                sample.column_names,
                (
                    -file_no,
                    -batch_no,
                    kind,
                    "odd.csv",
                    datetime(2024, 1, 1, tzinfo=UTC),
                    content,
                ),
            )
        )
        for file_no, (batch_no, kind, content) in enumerate(files, 1)
    ]
    path = tmp_path_factory.mktemp("uploads")
    pq.write_table(
        pa.Table.from_pylist(sample.to_pylist() + edge_cases, sample.schema),
        path / "site_uploads.parquet",
    )
    return str(path)


@pytest.fixture(scope="module")
def uploads(folder):
    return [
        Upload(
            row["file_id"],
            row["batch_id"],
            row["extract_kind"],
            *read_csv_bytes(row["file_bytes"]),
        )
        for row in pq.read_table(f"{folder}/site_uploads.parquet").to_pylist()
    ]


def find_visit_file(uploads, batch_id):
    empty_upload = Upload(0, batch_id, "timeseries", "", [], [])
    return next(
        (
            file
            for file in uploads
            if (file.batch_id, file.kind) == (batch_id, "timeseries")
        ),
        empty_upload,
    )


def find_matching_records(records, lookup_record, join_keys):
    return [
        record
        for record in records
        if all(
            lookup_record.get(key) is not None and record.get(key) == lookup_record[key]
            for key in join_keys
        )
    ]


def day(visit):
    return clean(visit.get("time_from_gk_days"))


def test_parsed_records_match_python_csv_reader(spark, folder, uploads):
    expected = [
        (file.file_id, n, file.encoding, cells)
        for file in uploads
        for n, cells in enumerate(file.records, 1)
    ]
    assert_same_rows(ingest.scan_csv_fallback(spark, folder).collect(), expected)


def test_normalizes_headers(spark, folder, uploads):
    expected = []
    for file in uploads:
        normalized = ["_".join(cell.lower().split()) for cell in file.header]
        for index, cell in enumerate(file.header):
            variants = (
                cell,
                cell.strip(),
                cell.strip().lower().replace(" ", "_"),
                normalized[index],
            )
            expected.append(
                (
                    file.file_id,
                    index + 1,
                    *variants,
                    normalized[index] not in normalized[:index],
                )
            )
    assert_same_rows(ingest.normalize_headers(spark, folder).collect(), expected)


def test_resolves_column_aliases_and_counts_non_null_values(spark, folder, uploads):
    expected = [
        (
            file.file_id,
            canonical,
            index + 1,
            sum(cells[index] is not None for cells in file.records),
        )
        for file in uploads
        for canonical, index in file.places().items()
    ]
    assert_same_rows(ingest.project_aliases(spark, folder).collect(), expected)


def test_fuzzy_matching_prefers_exact_over_substring(spark, folder, uploads):
    expected = []
    for file in (file for file in uploads if file.header):
        columns = list(
            enumerate(("_".join(cell.lower().split()) for cell in file.header), 1)
        )
        for canonical, aliases in ALIASES_BY_KIND.get(
            file.kind, PATIENT_ALIASES
        ).items():
            exact = [
                ("exact", *entry)
                for alias in aliases
                for entry in columns
                if alias == entry[1]
            ]
            partial = [
                ("substring", *entry)
                for alias in aliases
                for entry in columns
                if alias in entry[1]
            ]
            expected.append(
                (file.file_id, canonical, *[*exact, *partial, ("none", None, None)][0])
            )
    assert_same_rows(ingest.project_fuzzy(spark, folder).collect(), expected)


def test_best_join_key_is_selected_per_batch(spark, folder, uploads):
    join_keys = {
        "gk_id": ["gk_id"],
        "gk_count": ["patient_identifier", "gk_count"],
        "nearest": ["patient_identifier"],
    }
    expected = []
    for plan_file in (file for file in uploads if file.kind == "gkdetails"):
        visit_file = find_visit_file(uploads, plan_file.batch_id)
        visit_columns = set(visit_file.join_places())
        shared_columns = (
            visit_columns & set(plan_file.join_places())
            if visit_columns & {"num_gk_targets", "target_volume_largest"}
            else set()
        )
        strategies = [
            name
            for name in join_keys
            if shared_columns.issuperset(join_keys[name])
            and (name != "nearest" or "time_from_gk_days" in visit_columns)
        ]
        for plan in plan_file.named_records():
            matches = (
                find_matching_records(
                    visit_file.named_records(), plan, join_keys[strategies[0]]
                )
                if strategies
                else []
            )
            if strategies == ["nearest"]:
                matches = sorted(
                    (visit for visit in matches if day(visit) is not None),
                    key=lambda v: (abs(day(v)), day(v)),
                )[:1]
            plan_values = clean(plan.get("margin_dose")), clean(
                plan.get("largest_target_volume_cc")
            )
            for visit in matches or [{}]:
                visit_values = clean(visit.get("num_gk_targets")), clean(
                    visit.get("target_volume_largest")
                )
                expected.append(
                    (
                        plan_file.batch_id,
                        plan["record_no"],
                        [*strategies, "none"][0],
                        visit.get("record_no"),
                        *plan_values,
                        *visit_values,
                    )
                )
    assert {row[2] for row in expected} == {*join_keys, "none"}
    assert_same_rows(curation.join_best_key(spark, folder).collect(), expected)


def test_etl_isolates_batches_and_writes_file_reports(spark, folder, uploads, tmp_path):
    expected = []
    for file in (file for file in uploads if file.kind == "individual"):
        visits = [
            visit
            for visit in find_visit_file(uploads, file.batch_id).named_records()
            if day(visit) is not None
        ]
        for record in file.named_records():
            history = sorted(
                find_matching_records(visits, record, ["patient_identifier"]), key=day
            )
            baseline = [
                *(visit for visit in reversed(history) if day(visit) <= 0),
                *history,
                {},
            ][0]
            days_to_death = clean(record.get("days_to_death_from_gk"))
            follow_up_days = clean(record.get("total_fu_time"))
            label = (
                1
                if days_to_death is not None and 0 <= days_to_death <= 365
                else 0 if (follow_up_days or 0) >= 365 else None
            )
            values = (
                record.get("patient_identifier"),
                clean(record.get("age")),
                label,
                clean(baseline.get("kps")),
            )
            expected.append((file.batch_id, record["record_no"], *values))
    patients_df = curation.etl_site_uploads(spark, folder, str(tmp_path))
    columns = (
        "batch_id",
        "record_no",
        "patient_identifier",
        "age",
        "label_os_365d",
        "kps_pre_gk",
    )
    assert_same_rows(collect_sorted_rows(patients_df, *columns), expected)

    plans_df = spark.read.parquet(f"{tmp_path}/plans_enriched.parquet")
    plans_df = plans_df.where("batch_id BETWEEN -6 AND -1 AND record_no = 1")
    columns = "batch_id", "join_key", "visit_record_no", "label_rn_180d", "kps_pre_gk"
    duplicate_rows = [(-3, "nearest", 2, 1, 90.0)] * 2
    undated_rows = [(-4, "gk_count", visit_no, 1, None) for visit_no in (1, 2)]
    assert (
        collect_sorted_rows(plans_df.where("join_key != 'none'"), *columns)
        == undated_rows + duplicate_rows
    )
    headerless_ids = collect_sorted_rows(
        spark.read.json(f"{tmp_path}/headerless_files"), "file_id"
    )
    assert headerless_ids == sorted(
        (file.file_id,) for file in uploads if not file.header
    )
    mapping_df = spark.read.json(f"{tmp_path}/column_mapping").dropna()
    expected_mapping = [
        (file.file_id, name, file.header[index])
        for file in uploads
        for name, index in file.places().items()
    ]
    assert_same_rows(
        collect_sorted_rows(mapping_df, "file_id", "canonical", "header"),
        expected_mapping,
    )


def test_site_plans_include_all_measures_from_matched_visit(
    spark, folder, uploads, tmp_path
):
    plans_df = curation.build_site_plans(spark, folder, str(tmp_path))
    assert len(plans_df.columns) == 42
    matched_rows = plans_df.where("visit_record_no IS NOT NULL").collect()
    assert any(row.mean_dose_largest or row.v12_cc_largest for row in matched_rows)
    for row in matched_rows:
        file = find_visit_file(uploads, row.batch_id)
        columns = [cell.strip().lower().replace(" ", "_") for cell in file.header]
        visit = dict(
            reversed(list(zip(columns, file.records[row.visit_record_no - 1])))
        )
        assert list(row[13:35]) == [
            clean(visit.get(header)) for (header,) in SESSION_MEASURES.values()
        ]
    assert collect_sorted_rows(
        plans_df.where("batch_id = -3 AND record_no = 1"), "patient_record_no"
    ) == [(1,), (2,)]


def test_deployed_models_are_validated_per_batch_and_pooled(
    spark, folder, sample_data, tmp_path
):
    for name, source_dir in (("site_uploads", folder), ("model_terms", sample_data)):
        (tmp_path / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")
    metrics = {
        row[:2]: row
        for row in validation.validate_on_uploads(
            spark, str(tmp_path), str(tmp_path)
        ).collect()
    }
    for name, table in (("os_365d", "patients"), ("rn_180d", "plans_enriched")):
        df = spark.read.parquet(f"{tmp_path}/{table}.parquet")
        probability = inputs.models(spark, sample_data, [name])[name].probability(df)
        scores_pdf = df.selectExpr(
            "batch_id", f"label_{name} AS y", f"round({probability}, 9) AS p"
        ).toPandas()
        for batch_id, batch_pdf in [
            ("all", scores_pdf),
            *scores_pdf.groupby("batch_id"),
        ]:
            row, labelled = metrics[name, str(batch_id)], batch_pdf.dropna()
            assert row[2:5] == (len(batch_pdf), len(labelled), labelled.y.sum())
            assert row.auc == (
                pytest.approx(auc(labelled.y, labelled.p))
                if labelled.y.nunique() == 2
                else None
            )
            assert row.brier == (
                pytest.approx(((labelled.p - labelled.y) ** 2).mean())
                if len(labelled)
                else None
            )


def test_streamed_visit_files_emit_events_exactly_once(
    spark, folder, uploads, tmp_path
):
    expected = [
        (
            file.file_id,
            visit["record_no"],
            visit.get("patient_identifier"),
            visit.get("visit_class"),
            day(visit),
        )
        + (clean(visit.get("ctcae_cns_necrosis")), clean(visit.get("kps")))
        for file in uploads
        if file.kind == "timeseries"
        for visit in file.named_records()
    ]
    for _ in range(2):
        assert_same_rows(
            live.stream_site_uploads(spark, folder, str(tmp_path)).collect(), expected
        )
    assert (-2,) in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/headerless_files"), "file_id"
    )
