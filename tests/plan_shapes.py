"""Looking at physical plans."""

import re

from pyspark.sql import DataFrame

# All pairs of rows, Python in the tasks, and aggregates that hold a whole group in memory.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|"
    r"functions=.*\b(collect_list|collect_set|percentile|mode)\("
)
_SINGLE_PARTITION_WINDOW_PATTERN = re.compile(
    r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def get_physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    """The text that `explain` would print."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


def assert_scalable(rows: DataFrame) -> None:
    """The plan has no step that would fail on a large or skewed table."""
    plan = get_physical_plan(rows)
    assert not _UNSCALABLE_PLAN_PATTERN.search(plan), plan
    assert not _SINGLE_PARTITION_WINDOW_PATTERN.search(plan), plan


def get_scanned_columns(rows: DataFrame) -> list[set[str]]:
    """The columns that each file scan of the plan reads."""
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(rows, "formatted")
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]
