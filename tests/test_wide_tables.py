"""Test reading and writing wide tables, on the order of a thousand columns."""

import pyarrow as pa
from pyarrow import parquet

from panelrisk.operators.skew import HEAVY_KEY_MIN_ROWS
from panelrisk.plans.features import blocks
from panelrisk.sources.tables import write_table

BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"


def test_wide_table_integers_round_trip_with_delta_encoding(spark, tmp_path):
    columns = {f"x_{i}": [i, None, 2**63 - 1, -(2**63), *[0] * 200] for i in range(501)}
    stored = write_table(
        spark.createDataFrame(pa.table(columns)).coalesce(1), f"{tmp_path}/wide"
    )
    [part_file] = tmp_path.glob("wide/*.parquet")
    assert (
        "DELTA_BINARY_PACKED"
        in parquet.read_metadata(part_file).row_group(0).column(0).encodings
    )
    assert (
        stored.toArrow().to_pydict()
        == parquet.read_table(part_file).to_pydict()
        == columns
    )


def test_blocks_are_read_in_small_batches_without_changing_session_conf(
    strained, folders, tmp_path, monkeypatch
):
    conf_values = []
    original_build = blocks.build_blocks
    original_batch_size = strained.conf.get(BATCH_SIZE_CONF)

    def spy_build_blocks(statements, names, store):
        conf_values.extend(
            map(statements.sparkSession.conf.get, [BATCH_SIZE_CONF, HEAVY_KEY_MIN_ROWS])
        )
        original_build(statements, names, store)

    monkeypatch.setattr(blocks, "build_blocks", spy_build_blocks)
    stored = blocks.write_blocks(
        strained, folders["odd"], str(tmp_path), "train", ["cat"]
    )["cat"]
    assert conf_values == ["128", "5"]
    assert (
        stored.sparkSession is strained
        and strained.conf.get(BATCH_SIZE_CONF) == original_batch_size
    )
