"""Tests for jobs that read or write files outside the data directory. Files are synthetic, some deliberately malformed."""

import json

import pandas as pd
import pyarrow as pa
import pytest

from panelrisk.plans.intake import deliveries
from panelrisk.plans.intake import jobs as intake
from panelrisk.schema import MEASUREMENTS, STATEMENTS
from tests.support import network_scores, risk_score


def write_files(directory, contents: dict[str, str]) -> str:
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).write_text(content)
    return str(directory)


def test_csv_import_resolves_headers_per_file(spark, tmp_path):
    contents = {
        "a.csv": ",customer_ID,target\n0,c,0\n",
        "b.csv": ",target,customer_ID\n0,1,77\n",
    }
    input_dir = write_files(tmp_path / "in", contents)
    imported_df = intake.import_csv_table(
        spark, f"{tmp_path}/data", "train_labels", input_dir
    )
    assert dict(imported_df.collect()) == {"c": 0, "77": 1}


def test_prediction_import_handles_mixed_layouts_and_reports_skipped_files(
    spark, tmp_path
):
    contents = {
        "plain [1].csv": 'customer_ID,prediction\n" a,""b""\nü",0.1\n,\n',
        "indexed.csv": "Unnamed: 0,prediction,customer_ID\n0,1.5e-7,c\n1,1.5e-7,c\n",
        "header.csv": "customer_ID,prediction\n",
        "nothing.csv": "",
        "other.csv": "id,score\n1,2\n",
    }
    imported_df = deliveries.import_prediction_folder(
        spark, "", write_files(tmp_path / "in", contents), f"{tmp_path}/out"
    )
    expected = [
        ("plain [1].csv", ' a,"b"\nü', 0.1),
        ("plain [1].csv", None, None),
        *[("indexed.csv", "c", 1.5e-7)] * 2,
    ]
    assert sorted(map(tuple, imported_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    unused_files = json.loads((tmp_path / "out/unused_files.json").read_text())
    expected_reasons = {
        "header.csv": "no_data_rows",
        "nothing.csv": "no_data_rows",
        "other.csv": "missing_columns",
    }
    assert {
        path.rpartition("/")[2]: reason for path, reason in unused_files.items()
    } == expected_reasons


def test_strip_index_column_writes_every_file_and_preserves_keys(spark, tmp_path):
    header = "customer_ID,prediction"
    files = {
        "odd": [f",{header}", '0,x"y,0.5', "1,#a\\,", '2," b,1.0'],
        "bad": [header, "?"],
    }
    rows = [
        (0, name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    columns = ["line_id", "file_name", "line_no", "line_text"]
    pd.DataFrame(rows, columns=columns).to_parquet(
        tmp_path / "submission_lines.parquet"
    )
    intake.strip_index_column(spark, str(tmp_path), f"{tmp_path}/out")
    assert {
        part.parent.name: part.read_text()
        for part in tmp_path.glob("out/repaired/*/*.csv")
    } == {
        "file_name=odd": 'customer_ID,prediction\nx"y,0.5\n#a\\,\n" b,1.0\n',
        "file_name=bad": "customer_ID,prediction\n",
    }


def test_backtest_uses_valid_lines_and_non_conflicting_labels(spark, folders, tmp_path):
    fields = ["customer_id", "s_2", *STATEMENTS.value_columns]

    def make_csv(column_order: list[str], *rows: tuple) -> str:
        lines = (
            ",".join(dict(zip(fields, row)).get(name, "") for name in column_order)
            for row in rows
        )
        return "\n".join([",".join(column_order).upper(), *lines])

    contents = {
        "usual.csv": make_csv(
            fields,
            ("a", "2018-01-01", "9", "0.3"),
            ("a", "2018-02-01", "0.5"),
            ("b", "2018-02-30"),
        ),
        "reversed.csv": make_csv(
            fields[::-1],
            ("a", "2018-02-01", "0.7", "NaN"),
            ("b", "2018-01-01"),
            ("c", "2018-01-01"),
        ),
        "short.csv": make_csv(fields[:-1], ("d", "2018-01-01")),
    }
    (tmp_path / "labels.csv").write_text(
        "target,customer_ID\n1.0,a\n+1,a\n0,b\nyes,b\n0,c\n1,c\n"
    )
    paths = (
        write_files(tmp_path / "in", contents),
        f"{tmp_path}/labels.csv",
        f"{tmp_path}/out",
    )
    actual = (
        deliveries.backtest_csv_delivery(spark, folders["odd"], *paths)
        .toPandas()
        .sort_values("customer_id")
    )

    inputs = pd.DataFrame({"p_2": [0.7, 0, 0], "p_3": [0.3, 0, 0]}).reindex(
        columns=MEASUREMENTS, fill_value=0
    )
    expected = network_scores(
        pd.read_parquet(f"{folders['odd']}/network_weights.parquet"), inputs
    )
    assert list(actual["score"]) == pytest.approx(list(expected))
    assert (list(actual["statements"]), list(actual["target"].fillna(-1))) == (
        [3, 1, 1],
        [1, 0, -1],
    )
    assert set(actual["risk_score"].round(9)) == {
        round(risk_score(actual.dropna().eval("prediction = score")), 9)
    }
    quarantine = pd.read_parquet(tmp_path / "out/quarantine")
    assert dict(quarantine[["file_name", "reason"]].values) == {
        "usual.csv": "bad_date",
        "short.csv": "bad_header",
    }
    label_problems = pd.read_parquet(tmp_path / "out/label_problems")
    assert dict(label_problems[["customer_id", "reason"]].values) == {
        "b": "unusable",
        "c": "conflicting",
    }


def test_export_unions_inputs_by_column_name(spark, tmp_path):
    pd.DataFrame({"x": [0.1, -2.0, None], "name": ['a,"b"', "", None]}).to_parquet(
        tmp_path / "first"
    )
    pd.DataFrame({"name": [" ü"], "x": [0.2]}).to_parquet(tmp_path / "second")
    summary_df = deliveries.export_parquet_folders(
        spark, "", folders=[f"{tmp_path}/first", f"{tmp_path}/second"]
    )
    assert sorted(summary_df.collect()) == [
        ("table", "name", 4, 2, None, None, " ü", 'a,"b"'),
        ("table", "x", 4, 1, 0.1 + 0.2, -2, None, None),
    ]


@pytest.mark.job(deliveries.export_parquet_folders, "small")
def test_export_preserves_stored_model_inputs(run):
    statements = pd.concat(run.parquet(f"stored/{name}") for name in ("train", "test"))
    for name, stored in {
        "statements": statements,
        "features": run.parquet("stored/extended_train"),
    }.items():
        summary = run.rows[run.rows["export_name"] == name].set_index("column_name")
        numeric_values = stored.select_dtypes("number")
        assert list(run.csv(name).columns) == list(stored.columns) and set(
            summary["row_count"]
        ) == {len(stored)}
        assert summary["positive_sum"].dropna().to_dict() == pytest.approx(
            numeric_values.astype(float).clip(0).sum().to_dict()
        )
    assert run.rows["export_name"].value_counts().to_dict() == {
        "features": 921,
        "statements": 191,
    }


def test_large_export_is_compressed_losslessly(spark, tmp_path):
    pdf = pd.DataFrame(
        {
            "x": [0.1 + 0.2, -2.0, None] * 500,
            "name": ['a,"b"', "two\nlines", " ü"] * 500,
        }
    )
    pdf.to_parquet(tmp_path / "rows")
    plain_df, compressed_df = (
        deliveries.export_parquet_folders(
            spark,
            "",
            f"{tmp_path}/{name}",
            [f"{tmp_path}/rows"],
            compress_above=threshold,
        )
        for name, threshold in {"plain": pdf.size, "compressed": pdf.size - 1}.items()
    )
    [csv_path], [zstd_path] = tmp_path.glob("plain/table/*.csv"), tmp_path.glob(
        "compressed/table/*.csv.zst"
    )
    assert sorted(compressed_df.collect()) == sorted(plain_df.collect())
    assert pa.input_stream(zstd_path).read() == csv_path.read_bytes()
    assert 3 * zstd_path.stat().st_size < csv_path.stat().st_size
