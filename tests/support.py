"""Test helpers for comparing results, inspecting query plans and injecting failures."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from spinledger.session import session_settings
from spinledger.sources.files import HadoopFileSystem


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def collect_sorted_rows(table: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    rows = table.collect() if isinstance(table, DataFrame) else table
    return sorted(map(tuple, rows), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, input_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in `input_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(
    actual_df: DataFrame, statement: str, input_dir: str | Path
) -> None:
    columns, rows = run_sql(statement, input_dir)
    assert (
        actual_df.columns == columns
    ), f"got columns {actual_df.columns}, expected {columns}"
    assert_same_rows(actual_df, rows)


def get_file_mtimes(root: str | Path) -> dict[Path, int]:
    """Map every file under `root` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def count_rows_written(
    root: str | Path, files_before: dict[Path, int]
) -> dict[str, int]:
    """Count rows per warehouse table in the files added since `get_file_mtimes` returned `files_before`."""
    counts = Counter()
    for path in get_file_mtimes(root).keys() - files_before.keys():
        if path.suffix == ".parquet":
            counts[path.relative_to(root).parts[0]] += pq.read_metadata(path).num_rows
    return dict(counts)


def count_operator_output_rows(
    df: DataFrame,
    operator_pattern: str,
    metric: str = "numOutputRows",
    column: str = "",
) -> list[int]:
    """Execute `df` and return `metric` for each operator matching `operator_pattern`, such as `Join` or `Scan`.

    If `column` is given, include only operators whose output contains it.
    """

    def collect_metrics(node) -> Iterable[int]:
        if re.search(
            operator_pattern, node.nodeName()
        ) and column in node.output().mkString(" "):
            yield node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from collect_metrics(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from collect_metrics(node.plan())
        for subplans in (node.children(), node.subqueries()):
            for index in range(subplans.size()):
                yield from collect_metrics(subplans.apply(index))

    df.collect()
    return list(collect_metrics(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of rows written by each shuffle."""
    return count_operator_output_rows(df, "^Exchange", "shuffleRecordsWritten")


@contextmanager
def shuffles_per_table():
    """Yield a dict mapping each warehouse table written in the block to the number of shuffles in its plan."""
    original_save, counts = DataFrameWriter.save, {}

    def count_and_save(writer, path, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        counts[Path(path).parent.name] = len(re.findall(r"\bExchange ", plan))
        original_save(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "save", count_and_save):
        yield counts


@contextmanager
def rows_shuffled_with(column: str, table: str):
    """Yield a list with the number of shuffled rows containing `column` for each write to `table` in the block.

    Automatic broadcast joins are disabled so that joins are planned as they would be for large tables.
    """
    original_save, counts = DataFrameWriter.save, []

    def count_and_save(writer, path, *args, **kwargs):
        if Path(path).parent.name == table:
            with session_settings(
                writer._df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            ):
                counts.append(
                    sum(
                        count_operator_output_rows(
                            writer._df, "^Exchange", "shuffleRecordsWritten", column
                        )
                    )
                )
        original_save(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "save", count_and_save):
        yield counts


class SimulatedJobFailure(RuntimeError):
    """Raised to simulate a job being killed."""


@contextmanager
def failing(
    owner,
    name: str,
    when=lambda *args: True,
    times: int | None = None,
    afterwards: bool = False,
):
    """Patch a function to raise `SimulatedJobFailure` before it runs, or after if `afterwards`. Yield the failed calls."""
    original, failed_calls = getattr(owner, name), []

    def fail_or_call(*args, **kwargs):
        if not when(*args) or len(failed_calls) == times:
            return original(*args, **kwargs)
        failed_calls.append(args)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedJobFailure(name)

    with mock.patch.object(owner, name, fail_or_call):
        yield failed_calls


def fail_before_commit():
    """Make jobs fail after writing their data, just before committing the new version."""
    return failing(HadoopFileSystem, "create_text")
