"""Tests for file I/O and stored tables. The malformed and unusually quoted test data is synthetic."""

import pytest
from pyspark.errors import PySparkException

from cohortline.session import CHECKPOINT_SETTING, new_output_dir
from cohortline.sources.csv_files import read_csv
from cohortline.sources.sinks import write_csv, write_json_lines
from cohortline.sources.stored import AppendTable, UpsertTable
from cohortline.sources.tables import read_extract, read_optional
from tests.helpers import collect_sorted_rows, settings, create_df


def test_csv_round_trip_preserves_special_characters_and_bigint_ids(spark, tmp_path):
    texts = [
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "back\\",
        '\\"',
        "#note",
        "é😀",
        "x" * 50_000,
    ]
    rows = [
        (line_no, 2**63 - 1 - line_no, text)
        for line_no, text in enumerate([*texts, None])
    ]
    missing_value_rows = [(100, None, ""), (101, None, "NA")]
    write_csv(
        create_df(
            spark, "line_no BIGINT, id BIGINT, text STRING", rows + missing_value_rows
        ),
        f"{tmp_path}/copy",
    )
    df = read_extract(spark, f"{tmp_path}/copy", {"id": "bigint"})
    assert collect_sorted_rows(df) == [*rows, (100, None, None), (101, None, None)]


def test_csv_encoding_is_detected_per_file(spark, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(
        "\N{BYTE ORDER MARK}site,año\r\nzürich,1\r\n".encode()
    )
    (tmp_path / "b 100%.csv").write_bytes("site,año\nbesançon,2\n".encode("latin-1"))
    (tmp_path / "c.csv").write_bytes(b"")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["site", "año"]
    assert collect_sorted_rows(df) == [("besançon", "2"), ("zürich", "1")]


def test_missing_line_numbers_are_assigned_in_file_order(spark, tmp_path):
    (tmp_path / "visits.csv").write_text("kps,kps\nc,1\nb\n\na,3,surplus\n")
    df = read_extract(spark, f"{tmp_path}/visits.csv")
    assert df.columns == ["line_no", "kps", "kps"]
    assert [row[1:] for row in collect_sorted_rows(df)] == [
        ("c", "1"),
        ("b", None),
        ("a", "3"),
    ]


def test_files_are_unioned_by_column_name_and_numbered_in_path_order(spark, tmp_path):
    (tmp_path / "2020.csv").write_text("patient,age\né,70\n")
    (tmp_path / "2021.csv").write_bytes(
        ("age,note,patient\n71,ü,é\n" + "1,,x\n" * 50).encode("latin-1")
    )
    df = read_extract(spark, str(tmp_path))
    assert df.columns == ["line_no", "patient", "age", "note"]
    assert collect_sorted_rows(df.filter("patient = 'é'")) == [
        (0, "é", "70", None),
        (1, "é", "71", "ü"),
    ]


def test_csv_is_splittable_unless_it_has_multiline_fields(spark, tmp_path):
    records = "".join(f'{i},"a, ""b""",5" nail\r\n' for i in range(2000))
    (tmp_path / "plain.csv").write_text(f"n,text,size\r\n{records}", newline="")
    (tmp_path / "broken.csv").write_text(
        f'n,text,size\r\n{records}2000,5" nail,"two\nlines"\r\n', newline=""
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert read_csv(spark, f"{tmp_path}/plain.csv").rdd.getNumPartitions() > 4
        single_line_df = read_extract(spark, f"{tmp_path}/plain.csv")
        assert collect_sorted_rows(single_line_df) == [
            (i, str(i), 'a, "b"', '5" nail') for i in range(2000)
        ]
        assert collect_sorted_rows(read_extract(spark, f"{tmp_path}/broken.csv"))[
            -1
        ] == (2000, "2000", '5" nail', "two\nlines")


def test_long_header_is_not_truncated(spark, tmp_path):
    columns = [f"{i}{'x' * 100_000}" for i in range(4)]
    (tmp_path / "wide.csv").write_text(f"{','.join(columns)}\n1,2,3,4\n")
    assert read_csv(spark, str(tmp_path)).first().asDict() == dict(zip(columns, "1234"))


def test_read_optional_returns_none_for_missing_table(spark, tmp_path):
    assert read_optional(spark, f"{tmp_path}/plans.parquet") is None
    assert read_optional(spark, None) is None


def test_write_json_lines_preserves_nulls_and_overwrites_output(spark, tmp_path):
    write_json_lines(
        create_df(spark, "run STRING, auc DOUBLE", [("old", 0.5)]), str(tmp_path)
    )
    written_df = write_json_lines(
        create_df(spark, "run STRING, auc DOUBLE", [("new", None)]), str(tmp_path)
    )
    assert collect_sorted_rows(written_df) == [("new", None)]
    assert (
        "".join(part.read_text() for part in tmp_path.glob("*.json"))
        == '{"run":"new","auc":null}\n'
    )


def test_new_output_dir_is_under_checkpoint_dir(spark):
    assert new_output_dir(spark, "trial").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_upserts_replace_all_rows_for_a_key_across_snapshots(spark, tmp_path):
    loads = [
        [(1, "a"), (2, "a"), (3, "a")],
        [(2, "b"), (2, "c")],
        [(1, "d"), (4, "d")],
        [(2, "e")],
        [],
    ]
    table, expected = (
        UpsertTable(
            spark,
            str(tmp_path),
            create_df(spark, "id INT, v STRING", []).schema,
            ["id"],
            2,
        ),
        [],
    )
    assert collect_sorted_rows(table.read()) == []
    for load in loads:
        table.write(create_df(spark, "id INT, v STRING", load))
        expected = sorted([row for row in expected if row[0] not in dict(load)] + load)
        assert collect_sorted_rows(table.read()) == expected


def test_appends_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema)
    table.write(spark.range(2), 0)
    with pytest.raises(PySparkException):
        table.write(
            spark.range(2, 9).selectExpr(
                "IF(id = 8, raise_error('stopped'), id) AS id"
            ),
            1,
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.write(spark.range(2, 3), 1)
    table.write(spark.range(2, 3), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
