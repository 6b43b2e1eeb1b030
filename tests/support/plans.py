"""Inspect a DataFrame's executed physical plan."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter

# Operators that do not scale with cluster size.
_UNSCALABLE_PLAN_PATTERNS = {
    "a nested-loop or cross join": r"BroadcastNestedLoopJoin|CartesianProduct",
    "Python in the executors": r"EvalPython|InPandas|InArrow",
    "a window without partitions": r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) NULLS)",
}


def get_final_plan(df: DataFrame) -> str:
    """Return the physical plan. This is the final adaptive (AQE) plan only once ``df`` has been collected."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


def with_plan_check(write: Callable) -> Callable:
    """Wrap a ``DataFrameWriter`` method to assert that the plan is scalable before writing."""

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable(get_final_plan(writer._df))
        write(writer, *args, **kwargs)

    return check_and_write


def find_file_scans(plan: str, column: str) -> list[str]:
    """Return the Parquet file scans in ``plan`` that read ``column``."""
    return re.findall(rf"FileScan parquet \[[^\]]*\b{column}#.*", plan)


def assert_scalable(plan: str) -> None:
    for description, pattern in _UNSCALABLE_PLAN_PATTERNS.items():
        assert not re.search(pattern, plan), f"the plan has {description}"
