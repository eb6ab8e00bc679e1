"""Column roles for panel data and schemas for the card statement tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

CUSTOMER = "customer_id"
TARGET = "target"
PREDICTION = "prediction"
MODEL = "model"
FOLD = "fold"

# Marks a missing numeric value in tree-model input, or an abstention in pseudo-labels.
SENTINEL = -127
# Sample weight that corrects for the 20x downsampling of non-defaults in the labels.
NON_DEFAULT_WEIGHT = 20


@dataclass(frozen=True)
class PanelSpec:
    """Column roles for a panel dataset.

    Attributes:
        entity: Entity key column. Never null.
        time: Date or timestamp column. Never null.
        tiebreak: Unique integer column that orders rows with the same entity and time.
        measurements: Continuous columns.
        categories: Categorical columns, numeric or string.
        codes: Mapping from known values to integer codes for each string categorical column; the key ``None``
            maps to the code for missing values.
        zero_filled: Measurements where a missing value means no activity and is treated as 0.
    """

    entity: str
    time: str
    tiebreak: str
    measurements: tuple[str, ...]
    categories: tuple[str, ...] = ()
    codes: Mapping[str, Mapping[str | None, int]] = field(default_factory=dict)
    zero_filled: tuple[str, ...] = ()

    @classmethod
    def infer(
        cls,
        df: DataFrame,
        entity: str,
        time: str,
        tiebreak: str,
        categories: Sequence[str] = (),
        ignore: Sequence[str] = (TARGET,),
    ) -> PanelSpec:
        """Infer a spec from the schema, treating every numeric column without another role as a measurement."""
        excluded = {entity, time, tiebreak, *categories, *ignore}
        numeric_cols = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, NumericType)
        ]
        return cls(
            entity,
            time,
            tiebreak,
            tuple(name for name in numeric_cols if name not in excluded),
            tuple(categories),
        )

    @property
    def keys(self) -> tuple[str, str, str]:
        return self.tiebreak, self.entity, self.time

    @property
    def value_columns(self) -> tuple[str, ...]:
        return self.measurements + self.categories

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        return tuple(name for name in self.value_columns if name not in self.codes)

    def only(self, measurements: Iterable[str]) -> PanelSpec:
        """Return a copy with only the keys and the given measurements, so scans can prune the other columns."""
        return replace(self, measurements=tuple(measurements), categories=(), codes={})

    def schema(self) -> StructType:
        """Return the declared schema of the raw table."""
        key_fields = zip(self.keys, (LongType(), StringType(), DateType()))
        value_fields = (
            (name, StringType() if name in self.codes else DoubleType())
            for name in self.value_columns
        )
        return StructType(
            [
                StructField(name, data_type)
                for name, data_type in (*key_fields, *value_fields)
            ]
        )


def family(columns: Iterable[str], *prefixes: str) -> tuple[str, ...]:
    """Return the column names that start with any of the prefixes, preserving their order."""
    return tuple(name for name in columns if name.startswith(prefixes))


def _expand_column_ranges(prefix: str, ranges: str) -> list[str]:
    bounds = [[int(number) for number in part.split("-")] for part in ranges.split()]
    return [
        f"{prefix}_{number}"
        for pair in bounds
        for number in range(pair[0], pair[-1] + 1)
    ]


# The 177 measurement columns of a statement: payment, risk, spend, balance and delinquency.
MEASUREMENTS = (
    *_expand_column_ranges("p", "2-4"),
    *_expand_column_ranges("r", "1-28"),
    *_expand_column_ranges("s", "3 5-9 11-13 15-20 22-27"),
    *_expand_column_ranges("b", "1-29 31-33 36-37 39-42"),
    *_expand_column_ranges(
        "d",
        "39 41-56 58-62 65 69-84 86-89 91-94 96 102-113 115 118-119 121-125 127-145",
    ),
)
# The 11 categorical columns of a statement.
CATEGORIES = (
    "b_30",
    "b_38",
    "d_114",
    "d_116",
    "d_117",
    "d_120",
    "d_126",
    "d_63",
    "d_64",
    "d_66",
    "d_68",
)
# Integer codes for the two string categorical columns.
TEXT_CODES = {
    "d_63": {"CR": 0, "XZ": 1, "XM": 2, "CO": 3, "CL": 4, "XL": 5},
    "d_64": {None: -1, "O": 0, "-1": 1, "R": 2, "U": 3},
}

STATEMENTS = PanelSpec(
    entity=CUSTOMER,
    time="s_2",
    tiebreak="row_id",
    measurements=MEASUREMENTS,
    categories=CATEGORIES,
    codes=TEXT_CODES,
    zero_filled=family(MEASUREMENTS, "p_", "s_"),
)

LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING"
PREDICTION_SCHEMA = "customer_id STRING, model STRING, prediction DOUBLE"
