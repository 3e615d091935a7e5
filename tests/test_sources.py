from __future__ import annotations

import json
import math
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from foldwise.__main__ import main
from foldwise.operators.summing import FAN_IN, sum_batches
from foldwise.plans.crashes import crash_window_extract, read_recent_crashes
from foldwise.runtime import (
    CHECKPOINT_SETTING,
    collect_bounded,
    materialize,
    get_shared_dir,
)
from foldwise.sources.delimited import (
    read_csv,
    find_type_mismatches,
    parse_numeric_columns,
    write_csv,
)
from foldwise.sources.model_store import FORMAT_VERSION, load_model, save_model
from foldwise.sources.tables import SchemaError
from foldwise.sources.versions import get_next_version_path, publish, read_published
from tests.support.tables import create_df, collect_tuples


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    # Synthetic edge-case strings.
    texts = [
        "#first",
        'a,"b"',
        " padded ",
        "line\nbreak",
        "cr\rand\r\nlf",
        "ends\r",
        "back\\slash\\",
        '"',
        "naïve 🎃",
        " NA",
    ]
    numbers = [0.1 + 0.2, 1e-300, math.inf, -math.inf, *range(6)]
    df = create_df(
        spark,
        {"text": [*texts, "", "NA", None], "number": [*numbers, math.nan, None, 1]},
    )
    write_csv(df.repartition(3), str(tmp_path / "csv"))
    expected_df = create_df(
        spark, {"text": [*texts, None, None, None], "number": [*numbers, None, None, 1]}
    )
    assert collect_tuples(
        read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_tuples(expected_df)


def test_csv_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "people.csv").write_text("id,age\n1,NA\n2,old\n")
    with pytest.raises(SchemaError, match="header"):
        read_csv(spark, str(tmp_path), "id bigint, years int")
    typed_df = read_csv(spark, str(tmp_path), "id bigint, age int")
    with pytest.raises((PySparkException, Py4JJavaError), match="people.csv"):
        typed_df.collect()
    assert collect_tuples(
        find_type_mismatches(typed_df, read_csv(spark, str(tmp_path)))
    ) == [
        ("age", "int", "string"),
        ("id", "bigint", "int"),
    ]


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "people.csv").write_bytes(b"id,age\r\n1,30\r\n")
    assert collect_tuples(
        read_csv(spark, str(tmp_path), "id int, age int", line_end=None)
    ) == [(1, 30)]


def test_read_published_returns_latest_committed_version(spark, tmp_path):
    table_path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, table_path)
    first_version_path = publish(spark.range(1), table_path)
    publish(spark.range(2), table_path)
    Path(get_next_version_path(spark, table_path)).mkdir()
    assert (
        read_published(spark, table_path).count() == 2
        and Path(first_version_path).exists()
    )


def test_load_model_rejects_untrusted_classes(spark, tmp_path):
    valid_path = Path(save_model(spark, [1], str(tmp_path), "honest"))
    tampered_path = Path(get_next_version_path(spark, str(tmp_path)))
    shutil.copytree(valid_path / "arrays", tampered_path / "arrays")
    # Synthetic malicious model metadata.
    malicious_metadata = {
        "format": FORMAT_VERSION,
        "name": "forged",
        "model": {"class": "subprocess.Popen", "fields": {"args": ["true"]}},
    }
    create_df(spark, {"value": [json.dumps(malicious_metadata)]}).write.text(
        str(tampered_path / "description")
    )
    with pytest.raises(ValueError, match="may not refer"):
        load_model(spark, str(tmp_path))


def test_rerun_overwrites_extracted_window(spark, small_dir, tmp_path):
    two_year_count = crash_window_extract(spark, small_dir, str(tmp_path)).count()
    assert (
        crash_window_extract(spark, small_dir, str(tmp_path)).count() == two_year_count
    )
    assert (
        0
        < crash_window_extract(
            spark, small_dir, str(tmp_path), run_date=date(2025, 7, 1)
        ).count()
        < two_year_count
    )


def test_date_filter_is_pushed_down_to_scan(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = (
        read_recent_crashes(session, small_dir, date(2024, 7, 1))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "GreaterThan(crash_date,2022-07-01T00:00)" in plan.toString()


def test_schema_error_lists_missing_and_mistyped_columns(spark, small_dir, tmp_path):
    crashes = pq.read_table(f"{small_dir}/crashes.parquet")
    invalid_crashes = crashes.drop_columns(["latitude", "crash_hour"]).append_column(
        "crash_hour", crashes["crash_hour"].cast("string")
    )
    pq.write_table(invalid_crashes, tmp_path / "crashes.parquet")
    with pytest.raises(
        SchemaError, match="crash_hour is string, not int; column latitude .* is absent"
    ):
        crash_window_extract(spark, str(tmp_path))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert checkpoint_dir.parent == Path(spark.conf.get(CHECKPOINT_SETTING))
    assert (
        set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5 levels"):
        collect_bounded(spark.range(6), "levels", limit=5)


def test_sum_batches_tree_reduces_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=FAN_IN + 5)
    assert sum_batches(
        df, lambda batch: [(7, (len(batch), sum(batch["id"].to_pylist())))]
    ) == {7: (1000, 499_500)}


def test_cli_publishes_result(spark, small_dir, tmp_path):
    main(["order_revenue_holdout", small_dir, str(tmp_path)])
    result = read_published(spark, f"{tmp_path}/order_revenue_holdout/result").first()
    assert result.n_train > 2 * result.n_test > 0 and result.rsq > 0.4


def test_large_non_multiline_csv_is_split_into_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    (tmp_path / "big.csv").write_text(
        "id,note\n" + "".join(f'{n}," é, ""{n}"" "\n' for n in range(500)), "utf-8"
    )
    df = read_csv(session, str(tmp_path), "id int, note string", multiline=False)
    assert df.rdd.getNumPartitions() > 5
    assert dict(df.collect()) == {n: f' é, "{n}" ' for n in range(500)}
    with pytest.raises(SchemaError, match="header"):
        read_csv(session, str(tmp_path), "id int, remark string", multiline=False)


def test_parse_numeric_columns_accepts_only_finite_decimals(spark):
    valid_cases = {" 12 ": 12.0, "-.5": -0.5, "+3.": 3.0, "1E2": 100.0, None: None}
    invalid_values = [
        "1,234.5",
        "80.5 lb",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "٣",
        "1\t",
        " ",
        ".",
    ]
    parsed_rows = parse_numeric_columns(
        create_df(spark, {"x": [*valid_cases, *invalid_values]}), ["x"]
    ).collect()
    assert [row.x for row in parsed_rows] == [
        *valid_cases.values(),
        *[None] * len(invalid_values),
    ]
    assert [
        problem.raw_text for row in parsed_rows for problem in row.problems
    ] == invalid_values
