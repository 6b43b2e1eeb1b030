"""Test that every job with an SQL definition matches its result and uses a scalable plan."""

import pytest
from pyspark.sql import DataFrameWriter

from tallyhour import Inputs, Store, catalog
from tests.support.compare import assert_matches_sql_definition
from tests.support.plans import assert_scalable, with_plan_check, get_final_plan

JOBS_WITH_SQL_DEFINITION = [
    name for name in catalog.JOBS if catalog.has_reference_sql(name)
]


@pytest.fixture(scope="module")
def runs(request, spark, pool, awkward, sample):
    """Submit the selected cases to the pool before their tests run, and check the plan of every table they write."""
    inputs = {"awkward": Inputs(spark, awkward), "sample": Inputs(spark, sample)}

    def run_job(job, data):
        result = catalog.JOBS[job](spark, inputs[data])
        return result.toArrow(), get_final_plan(result), inputs[data].folder

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_definition
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", with_plan_check(DataFrameWriter.parquet)
        )
        yield {
            (case["job"], case["data"]): pool.submit(run_job, **case) for case in cases
        }


@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_job_matches_definition(runs, job, data):
    result, plan, folder = runs[job, data].result()
    assert (
        result.num_rows > 0 or data == "sample"
    ), "the awkward rows must give every job something to return"
    assert_matches_sql_definition(result, job, folder)
    assert_scalable(plan)


def test_plan_check_applies_to_store_writes(spark, runs):
    with pytest.raises(AssertionError, match="window without partitions"):
        Store.open(spark, None).replace(
            "ranks", spark.range(3).selectExpr("rank() OVER (ORDER BY id) AS rank")
        )


def test_job_names_are_unique():
    assert len(catalog.JOBS) == sum(len(module.__all__) for module in catalog.MODULES)
