"""Test file round trips, side outputs and bucketed table upserts."""

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from panelrisk.operators import updates
from panelrisk.operators.cleaning import nan_to_null
from panelrisk.plans.blending import jobs as blending
from panelrisk.plans.intake import jobs as intake
from panelrisk.schema import STATEMENTS
from panelrisk.sources import csv, files
from panelrisk.sources.keyed import BucketedTable
from panelrisk.sources.tables import (
    check_schema,
    read_statements,
    read_table,
    create_small_dataframe,
    write_parquet,
)
from tests.support import assert_same_rows, file_modification_times


def test_csv_round_trip_preserves_values(spark, folders, tmp_path):
    statements = nan_to_null(read_statements(spark, folders["odd"]))
    csv.write_csv(statements, f"{tmp_path}/export")
    expected = (
        statements.withColumn("d_63", expr("nullif(d_63, '')"))
        .toArrow()
        .sort_by("row_id")
    )
    actual = (
        csv.read_exported_csv(spark, f"{tmp_path}/export", statements.schema)
        .toArrow()
        .sort_by("row_id")
    )
    assert actual.to_pylist() == expected.to_pylist()


def test_csv_columns_are_strings_unless_type_inference_is_enabled(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,b\n1,x\n")
    assert csv.read_csv(spark, str(tmp_path)).collect() == [("1", "x")]
    assert csv.read_csv(spark, str(tmp_path), header=False).count() == 2
    assert csv.read_csv(spark, str(tmp_path), infer_types=True).collect() == [(1, "x")]


def test_imported_statements_are_numbered_in_file_order(spark, folders, tmp_path):
    original = pd.read_parquet(f"{folders['small']}/test_statements.parquet").drop(
        columns="row_id"
    )
    raw_df = original.rename(columns=str.upper)
    raw_df[:100].to_csv(tmp_path / "first.csv")
    raw_df[100:].to_csv(tmp_path / "second.csv")
    imported = intake.import_csv_table(
        spark, f"{tmp_path}/data", "test_statements", f"{tmp_path}/*.csv"
    )
    actual = imported.toPandas().sort_values("row_id", ignore_index=True)
    columns = ["customer_id", "s_2", *STATEMENTS.numeric_columns]
    pd.testing.assert_frame_equal(actual[columns], original[columns], check_exact=True)


def test_model_name_is_derived_from_prediction_file_name(spark, tmp_path):
    (tmp_path / "trees a+b.csv").write_text("customer_ID,prediction\nc,0.25\n")
    (tmp_path / "linear.csv").write_text("customer_ID,prediction\nc,high\n")
    assert set(csv.read_predictions(spark, str(tmp_path)).collect()) == {
        ("c", "trees a+b", 0.25),
        ("c", "linear", None),
    }


def test_schema_check_reports_type_mismatches_and_missing_columns(spark):
    with pytest.raises(
        ValueError,
        match="row_id should be bigint, but is string; customer_id .* absent",
    ):
        check_schema(
            create_small_dataframe(spark, [], "row_id STRING"),
            STATEMENTS.schema(),
            "statements",
        )


@pytest.mark.job(intake.ingest_statement_csv, "odd")
def test_every_line_is_loaded_or_quarantined_unchanged(run):
    lines = run.source("statement_lines").query("line_no > 1")
    quarantine = run.parquet("quarantine")
    assert sorted(
        [*run.parquet("statements")["line_id"], *quarantine["line_id"]]
    ) == list(lines["line_id"])
    assert len(quarantine.merge(lines)) == len(quarantine)
    assert set(quarantine["reason"]) == {
        "wrong_field_count",
        "empty_key",
        "bad_date",
        "bad_number",
    }


@pytest.mark.job(intake.denoise_statements, "odd")
def test_unknown_codes_are_reported(run):
    stored = run.parquet("train")
    assert stored["p_2"].dtype == "float32"
    unknown = stored[stored[["d_63", "d_64"]].isna().any(axis=1)]
    assert sorted(run.parquet("train_unknown_codes")["row_id"]) == sorted(
        unknown["row_id"]
    )


@pytest.mark.job(intake.strip_index_column, "odd")
def test_repaired_files_preserve_row_order(run):
    for name, lines in run.rows.sort_values("line_no").groupby("file_name"):
        repaired = run.csv(f"repaired/file_name={name}")
        assert list(repaired.columns) == ["customer_ID", "prediction"]
        assert list(repaired["customer_ID"]) == list(lines["customer_id"])
    assert len(run.rows) + len(run.parquet("quarantine")) == len(
        run.source("submission_lines").query("line_no > 1")
    )


@pytest.mark.job(blending.mean_ensemble_submission, "odd")
def test_submission_matches_template_and_conflicts_are_reported(run):
    assert list(run.csv("submission").columns) == ["customer_ID", "prediction"]
    assert sorted(run.csv("submission")["customer_ID"]) == sorted(
        run.source("submission_template")["customer_id"]
    )
    assert list(run.csv("conflicts")["model"]) == ["half_1"]


@pytest.mark.job(blending.consensus_labels, "odd")
def test_pseudo_labels_are_written_without_vote_columns(run):
    assert list(run.csv("pseudo_labels").columns) == ["customer_ID", "target"]
    assert run.json("label_counts.json") == {
        str(label): (run.rows["target"] == label).sum() for label in (1, 0, -127)
    }


def test_rerun_overwrites_only_its_own_output(spark, folders, tmp_path):
    first_result = intake.ingest_statement_csv(
        spark, folders["odd"], str(tmp_path)
    ).toArrow()
    assert_same_rows(
        intake.ingest_statement_csv(spark, folders["odd"], str(tmp_path)), first_result
    )

    mtimes = file_modification_times(tmp_path)
    for existing_dir in (tmp_path, tmp_path / "statements"):
        with pytest.raises(FileExistsError):
            intake.strip_index_column(spark, folders["odd"], str(existing_dir))
    assert file_modification_times(tmp_path) == mtimes


@pytest.mark.parametrize(
    "write, kind", [(write_parquet, "parquet"), (csv.write_csv, "csv")]
)
def test_overwrite_backs_up_previous_table_even_if_write_fails(
    spark, tmp_path, write, kind
):
    def count_rows(path) -> int:
        return spark.read.load(
            [str(part) for part in path.glob("part-*")], kind, header=True
        ).count()

    for size in (1, 2):
        write(spark.range(size), f"{tmp_path}/table")
    assert count_rows(tmp_path / "table") == 2
    with pytest.raises((PySparkException, Py4JJavaError)):
        write(
            spark.range(1).selectExpr("string(raise_error('stopped')) AS id"),
            f"{tmp_path}/table",
        )
    assert sorted(map(count_rows, tmp_path.glob(f"{files.BACKUP_DIR}/*/table"))) == [
        1,
        2,
    ]


def test_overwrite_backs_up_previous_report(spark, tmp_path):
    for version in (1, 2):
        files.write_json(spark, f"{tmp_path}/report.json", version)
    assert files.read_json(spark, f"{tmp_path}/report.json") == 2
    assert [
        path.read_text() for path in tmp_path.glob(f"{files.BACKUP_DIR}/*/report.json")
    ] == ["1"]


def test_output_is_recomputed_only_when_input_changes(spark, tmp_path):
    source, calls = tmp_path / "input", []

    def produce() -> None:
        files.produce_once(
            spark,
            f"{tmp_path}/output",
            files.signature(spark, [str(source)]),
            lambda: calls.append(1),
        )

    source.write_text("first")
    produce()
    produce()
    assert len(calls) == 1
    source.write_text("second")
    produce()
    assert len(calls) == 2


class TestKeyedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda values: create_small_dataframe(
            spark, values.items(), "key STRING, value INT"
        )

    @pytest.fixture
    def table(self, spark, rows, tmp_path):
        table = BucketedTable(spark, str(tmp_path), ["key"], max_changes=2)
        table.replace(rows({"a": 0, "b": 0, None: 0}))
        return table

    def test_upserts_and_deletes_apply_without_modifying_existing_files(
        self, table, rows, tmp_path
    ):
        mtimes = file_modification_times(tmp_path)
        table.upsert(rows({"a": 1, None: 1}), removed_keys=rows({"b": 0}))
        table.upsert(rows({"a": 2, "c": 2}))
        assert dict(table.read().collect()) == {"a": 2, "c": 2, None: 1}
        table.upsert(rows({"b": 3}), removed_keys=rows({"c": 0}))
        assert dict(table.read().collect()) == {"a": 2, "b": 3, None: 1}
        assert table.read().count() == 3
        assert mtimes.items() <= file_modification_times(tmp_path).items()

    def test_single_key_read_and_compaction_use_only_one_bucket(
        self, table, rows, tmp_path
    ):
        initial_values = {f"key {i}": 0 for i in range(100)}
        table.replace(rows(initial_values))
        mtimes = file_modification_times(tmp_path)
        for value in range(3):
            table.upsert(rows({"key 7": value}))
        [input_file] = table.read(near=rows({"key 7": 0})).inputFiles()
        written = {
            path.parent.name
            for path in file_modification_times(tmp_path).keys() - mtimes
            if path.suffix == ".parquet"
        }
        assert (
            written == {input_file.split("/")[-2]}
            and f"{table.version}-full" in input_file
        )
        assert dict(table.read().collect()) == initial_values | {"key 7": 2}

    def test_duplicate_version_is_ignored(self, table, rows):
        table.upsert(rows({"a": 1}), version=1)
        table.upsert(rows({"a": 2}), version=1)
        assert dict(table.read().collect())["a"] == 1

    def test_failed_upsert_leaves_table_unchanged(self, spark, table, rows):
        with pytest.raises(Exception, match="stopped"):
            table.upsert(
                spark.range(9).selectExpr(
                    "string(id) AS key",
                    "IF(id = 8, raise_error('stopped'), 1) AS value",
                )
            )
        assert dict(table.read().collect()) == {"a": 0, "b": 0, None: 0}
        table.upsert(rows({"a": 1}))
        assert dict(table.read().collect()) == {"a": 1, "b": 0, None: 0}


def test_merge_updates_is_order_independent_and_idempotent(spark, folders, tmp_path):
    spec = STATEMENTS.only(["p_2"])
    changes = read_table(spark, folders["odd"], "statement_updates").select(
        *updates.VERSION_COLUMNS, *spec.keys, "p_2"
    )

    def merge_batches(name, batches):
        table = BucketedTable(spark, f"{tmp_path}/{name}", ["row_id"])
        table.replace(
            updates.with_merge_metadata(
                read_statements(spark, folders["odd"]).select(*spec.keys, "p_2")
            )
        )
        for batch in batches:
            updates.merge_updates(table, batch, spec)
        return nan_to_null(table.read()).toArrow()

    late = changes.where("update_id >= 15")
    early = changes.where("update_id < 15")
    assert_same_rows(
        merge_batches("in_batches", [late, early, early]),
        merge_batches("at_once", [changes]),
    )
