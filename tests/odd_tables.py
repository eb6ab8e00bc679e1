"""Builders for a small, complete set of input tables with many edge cases. All data is synthetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from panelrisk.schema import MEASUREMENTS, STATEMENTS

NAN = float("nan")
MODELS = ["half_1", "half_2", *(f"outside_{i}" for i in range(9))]

_TEXT = pa.string()
_NUMBER = pa.float64()
_LONG = pa.int64()
_INT = pa.int32()


def _make_table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types.items()),
    )


def _random_choices(rng: np.random.Generator, options: list, count: int) -> list:
    return [options[i] for i in rng.integers(len(options), size=count)]


def _customers(prefix: str, count: int) -> list[str]:
    """Return hex customer IDs, then IDs that are short, padded, non-ASCII, or equal in their last 16 hex digits."""
    hex_ids = [
        hashlib.sha256(f"{prefix}{i}".encode()).hexdigest() for i in range(count)
    ]
    return [
        *hex_ids,
        prefix,
        f" {prefix} ",
        f"{prefix}é",
        prefix + "f" * 16,
        prefix + "F" * 16,
    ]


def _make_measurement(
    rng: np.random.Generator, column_index: int, count: int
) -> pa.Array:
    edge_cases = {
        3: [None] * count,
        4: [0.29] * count,
        5: _random_choices(rng, [0.0, -0.0, 1.0, -1.0, -0.005, NAN, None], count),
        6: _random_choices(rng, [*[None] * 40, 0.5, 12_345.678], count),
    }
    if column_index % 10 in edge_cases:
        return pa.array(edge_cases[column_index % 10], _NUMBER)
    values = np.where(rng.random(count) < 0.05, NAN, rng.normal(0.4, 0.5, count))
    return pa.array(values, mask=rng.random(count) < 0.1)


def _statements(
    rng: np.random.Generator,
    customer_ids: list[str],
    start_date: date,
    rare_level: float,
) -> pa.Table:
    """Build one statement per ``customer_ids`` entry, with few distinct dates, a duplicate column and duplicate rows appended."""
    count = len(customer_ids)
    columns = {
        "customer_id": customer_ids,
        "s_2": [
            start_date + timedelta(days=20 * int(step))
            for step in rng.integers(9, size=count)
        ],
        **{
            name: _make_measurement(rng, i, count)
            for i, name in enumerate(MEASUREMENTS)
        },
    }
    columns["r_7"] = columns["p_2"]
    string_levels = {
        "d_63": ["CR", "CR", "CO", "XL", "cr", " CO", "", 'a,"b"\nü', None],
        "d_64": ["O", "-1", "U", "NaN", None],
    }
    for name in STATEMENTS.categories:
        columns[name] = _random_choices(
            rng,
            string_levels.get(
                name, [*[-1.0, 0.0, 2.0, 10.0] * 5, rare_level, NAN, None]
            ),
            count,
        )
    table = pa.table(columns).take([*range(count), 0, 1, 2])
    return table.add_column(0, "row_id", pa.array(3 * rng.permutation(len(table))))


def _make_statement_customer_ids(customer_ids: list[str]) -> list[str]:
    """Return a customer ID per statement: one to nine rows per customer, plus a hot key with over a third of all rows."""
    repeated_ids = [
        customer_id
        for i, customer_id in enumerate(customer_ids[1:])
        for _ in range(1 + i % 9)
    ]
    return repeated_ids + [customer_ids[0]] * (len(repeated_ids) * 2 // 3)


def _make_updates(
    rng: np.random.Generator, train: pa.Table, customer_ids: list[str]
) -> pa.Table:
    """Build upserts with conflicting versions, customer changes, inserts and duplicates. One reassigns a customer's only statement."""
    updates = _statements(
        rng,
        _random_choices(rng, [*customer_ids[:4], "newcomer"], 27),
        date(2017, 12, 1),
        7.0,
    )
    only_statement_id = train["row_id"][
        train["customer_id"].to_pylist().index(customer_ids[10])
    ].as_py()
    row_ids = [
        only_statement_id,
        *_random_choices(rng, [0, 3, 6, 9, 1, 2], len(updates) - 1),
    ]
    issued_at = [
        datetime(2018, 4, 1 + int(day)) for day in rng.integers(3, size=len(updates))
    ]
    updates = updates.set_column(0, "row_id", pa.array(row_ids)).add_column(
        0, "issued_at", pa.array(issued_at)
    )
    return updates.add_column(0, "update_id", pa.array(range(len(updates)))).take(
        [*range(len(updates)), 4, 5]
    )


def _make_predictions(rng: np.random.Generator, customer_ids: list[str]) -> pa.Table:
    rows = [
        (customer_id, model, round(risk + rng.normal(0, 0.15), 1))
        for customer_id, risk in zip(
            customer_ids[1:], rng.uniform(-0.1, 1.1, len(customer_ids))
        )
        for model in MODELS
    ]
    invalid_rows = [
        rows[0],
        (customer_ids[2], "half_1", 0.123),
        (customer_ids[3], "half_2", NAN),
        (customer_ids[0], "half_2", None),
        ("stranger", "half_1", 0.9),
        *[(None, "outside_0", 0.5)] * (len(rows) // 2),
    ]
    return _make_table(
        rows + invalid_rows, customer_id=_TEXT, model=_TEXT, prediction=_NUMBER
    )


def _make_validation_scores(rng: np.random.Generator, labels: list[tuple]) -> pa.Table:
    rows = [
        (
            customer_id,
            model,
            i % 3,
            round(0.3 + 0.4 * (target == 1) + rng.normal(0, 0.3), 1),
        )
        for i, (customer_id, target) in enumerate(labels[2:])
        for model in ("linear", "network", "trees")
    ]
    invalid_rows = [
        rows[0],
        (labels[0][0], "linear", 0, NAN),
        (labels[0][0], "trees", 7, 1.0),
        (labels[1][0], "trees", 1, None),
    ]
    return _make_table(
        rows + invalid_rows, customer_id=_TEXT, model=_TEXT, fold=_INT, oof_pred=_NUMBER
    )


def _make_lines(lines_by_file: dict[str, list[str]]) -> pa.Table:
    rows = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    rows_with_ids = [(line_id, *row) for line_id, row in enumerate(rows)]
    return _make_table(
        rows_with_ids, line_id=_LONG, file_name=_TEXT, line_no=_LONG, line_text=_TEXT
    )


def _make_statement_lines() -> pa.Table:
    """Build a mix of valid and deliberately malformed CSV lines."""
    valid_row = {
        "customer_id": "c",
        "s_2": "2018-02-28",
        **dict.fromkeys(STATEMENTS.value_columns, "0.29"),
    }

    def make_line(**overrides: str) -> str:
        return ",".join((valid_row | {"d_63": "CR", "d_64": "-1"} | overrides).values())

    numbers = [
        "",
        "NaN",
        "nan",
        "-1.5e-3",
        "+.5",
        "5.",
        "1e999",
        "1e-999",
        " 1",
        "1d",
        "Infinity",
        "１",
        "0,5",
    ]
    dates = ["2018-02-30", "2018-2-3", "2020-02-29", ""]
    first_file = [
        make_line(),
        make_line(),
        "",
        make_line()[:50],
        make_line() * 2,
        *(make_line(p_2=text) for text in numbers),
        make_line(d_68="1e999"),
    ]
    second_file = [
        make_line(customer_id=""),
        make_line(d_63="cr"),
        make_line(d_63=""),
        make_line(d_64=""),
        *(make_line(s_2=text) for text in dates),
    ]
    return _make_lines(
        {
            "first.csv": [",".join(valid_row), *first_file],
            "second.csv": [",".join(valid_row), *second_file],
        }
    )


def _make_submission_lines(customer_ids: list[str]) -> pa.Table:
    """Build prediction files with and without an index column, including deliberately malformed lines."""

    def make_data_lines(step: int) -> list[str]:
        valid_lines = (
            f"{customer_id},{i * step % 7 / 7}"
            for i, customer_id in enumerate(customer_ids)
        )
        return [
            *valid_lines,
            "a,",
            "b,NaN",
            "c,high",
            "d,0,5",
            ",0.5",
            "e,1e999",
            f"{customer_ids[1]},0.99",
        ]

    indexed_files = {
        f"indexed {step}.csv": [
            f"{index_header},customer_ID,prediction",
            "",
            *(f"7,{text}" for text in make_data_lines(step)),
        ]
        for step, index_header in enumerate(["", "Unnamed: 0"] * 3, 1)
    }
    return _make_lines(
        {"plain.csv": ["customer_ID,prediction", *make_data_lines(1)], **indexed_files}
    )


def _make_network_weights(rng: np.random.Generator) -> pa.Table:
    units = [
        [*MEASUREMENTS, "unknown"],
        ["a", "b", "c", "d"],
        ["e", "f", "g"],
        ["score", "unused"],
    ]
    edges = [
        (layer, *pair)
        for layer in (1, 2, 3)
        for pair in product([*units[layer - 1], "bias"], units[layer])
    ]
    rows = [
        (weight_id, *edge, rng.normal(0, 0.3))
        for weight_id, edge in enumerate([*edges, edges[0]])
    ]
    return _make_table(
        rows,
        weight_id=_LONG,
        layer=_INT,
        from_unit=_TEXT,
        to_unit=_TEXT,
        weight=_NUMBER,
    )


def build() -> dict[str, pa.Table]:
    rng = np.random.default_rng(7)
    train_ids = _customers("a", 40)
    test_ids = _customers("b", 20)
    train = _statements(
        rng, _make_statement_customer_ids(train_ids), date(2017, 11, 1), rare_level=7.0
    )
    labels = [
        *zip(train_ids[:-2], _random_choices(rng, [0, 0, 1], len(train_ids))),
        (train_ids[-2], None),
        ("no statements", 1),
    ]
    template_rows = [
        (customer_id, 0.0) for customer_id in (*test_ids[:-1], "no statements")
    ]
    raw_targets = [
        "0",
        "1",
        "1",
        " 1.0 ",
        "\t1",
        "+1",
        "1e0",
        "-127",
        "",
        None,
        "NaN",
        "inf",
        "1e999",
        "yes",
        "１",
        "1\n",
    ]
    texts = [
        "Late fee, LATE fee!",
        "late payment",
        "late payment",
        None,
        "",
        "a b c",
        "Überzug_2 überzug_2 ٣٤ fee",
    ]
    return {
        "train_statements": train,
        "test_statements": _statements(
            rng,
            _make_statement_customer_ids([*test_ids, train_ids[1]]),
            date(2018, 11, 1),
            rare_level=8.0,
        ),
        "statement_updates": _make_updates(rng, train, train_ids),
        "train_labels": _make_table(labels, customer_id=_TEXT, target=_INT),
        "submission_template": _make_table(
            template_rows, customer_id=_TEXT, prediction=_NUMBER
        ),
        "model_predictions": _make_predictions(rng, test_ids),
        "validation_scores": _make_validation_scores(rng, labels),
        "statement_lines": _make_statement_lines(),
        "submission_lines": _make_submission_lines(test_ids),
        "raw_labels": _make_table(
            [(None, "1"), *(("c", text) for text in raw_targets)],
            customer_id=_TEXT,
            target=_TEXT,
        ),
        "network_weights": _make_network_weights(rng),
        "documents": _make_table(list(enumerate(texts)), doc_id=_LONG, text=_TEXT),
    }


def write(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
