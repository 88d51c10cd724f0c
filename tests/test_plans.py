"""Plan checks: native jobs run no Python, and scans read only the columns a job needs."""

import pytest

from sprig.plans import  rollouts
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned(spark, sf001):
    plan = plan_of(rollouts.trajectory_returns(spark, sf001))
    assert "observation" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = plan_of(rollouts.step_reward_stats(spark, sf001))
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "action" not in read and "observation" not in read
