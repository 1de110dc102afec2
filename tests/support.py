"""Shared test helpers for creating a Spark session, building test data and comparing results."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipdex.operators.joins import ROWS_PER_SALT_SETTING
from clipdex.sources.tables import SCHEMAS

# Force small inputs through the large-data code paths: broadcast joins are disabled, keys with
# only a few rows are salted, and groups are split across several partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_SALT_SETTING: "4",
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def create_spark_session(temp_dir: Path) -> SparkSession:
    """Create a local session in a time zone with a DST transition in the month the data covers."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. See :func:`create_arrow_table` for accepted schemas."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write every input table to ``folder`` as Parquet. Those missing from ``tables`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_json_record(document_id: str, *detections: tuple[object, object]) -> str:
    """Build a JSON line for one document from (type, confidence) detections."""
    types = {
        str(n): {"type": object_type, "confidence": score}
        for n, (object_type, score) in enumerate(detections)
    }
    return json.dumps({"meta": {document_id: {}}, "types": types})


def timestamp_at(seconds: float) -> datetime:
    """Return a timestamp offset from a base time one hour before DST starts in the session zone."""
    return datetime(2025, 3, 9, 1) + timedelta(seconds=seconds)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(df.select(spark_partition_id()).collect())
    return max(partition_sizes.values()) / partition_sizes.total()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written across all its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    record_counts = []
    for stage_id in stage_ids:
        with suppress(Py4JJavaError):
            record_counts.append(store.lastStageAttempt(stage_id).shuffleWriteRecords())
    # Long sessions evict skipped stages first. Those wrote nothing; no other stage may be missing.
    assert len(stage_ids) - len(record_counts) <= sum(
        store.job(job_id).numSkippedStages() for job_id in job_ids
    )
    return sum(record_counts)


def get_scanned_buckets(df: DataFrame) -> set[str]:
    """Return the parent directory names of the DataFrame's input files."""
    return {file.split("/")[-2] for file in df.inputFiles()}


def read_output_lines(folder: Path | str) -> list[str]:
    """Return the sorted lines of all part files in ``folder``."""
    texts = (part.read_text(encoding="utf-8") for part in Path(folder).glob("part-*"))
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def run_duckdb_query(
    data_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order and within float tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_duckdb_query(data_dir, sql)
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows(df, expected_rows)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-15)
    return one == other


def _sort_key(row: tuple) -> tuple:
    """Compare floats last so rounding errors cannot reorder rows that differ in other columns."""
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]
