"""Test helpers for comparing results and inspecting query execution."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_table(actual, expected):
    """Assert that two DataFrames have the same column names, types and rows."""
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def assert_same_rows(actual, expected):
    """Assert that rows are equal within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        mismatches = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert (
            not mismatches
        ), f"{mismatches} in the row that starts with {expected_row[:3]}"


def keyed(df, *key_cols):
    """Collect a DataFrame into a dict of rows by key, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def area_under_curve(scores, column="prediction"):
    """Compute ROC AUC from a pandas DataFrame, with defaulters as the positive class."""
    ranks = scores[column].rank()
    positives = scores.target.sum()
    u_statistic = ranks[scores.target == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(scores) - positives)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_executed_scans(df):
    """Run a query and count its scan nodes. Reused exchanges do not rescan files."""

    def count_scans(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_scans(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_scans(node.plan())
        branches = node.children(), node.subqueries()
        children = (nodes.apply(i) for nodes in branches for i in range(nodes.size()))
        return node.nodeName().startswith("Scan") + sum(map(count_scans, children))

    df.collect()
    return count_scans(df._jdf.queryExecution().executedPlan())


@contextmanager
def counting_jobs(spark):
    """Yield a function that returns the number of Spark jobs run inside the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def count_jobs():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    sc.setJobGroup(job_group, "counted")
    try:
        yield count_jobs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def _to_tuples(table):
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _row_sort_key(row):
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
