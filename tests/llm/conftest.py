import random

import pytest

from visitmart.operators import joins


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(params=[joins.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast threshold, then with every table treated as too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)


@pytest.fixture
def plans_run(spark):
    """Return a function that concatenates the physical plans of all queries the test has run so far."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().reverseIterator()

    prior_executions = get_executions_newest_first()
    baseline_id = (
        prior_executions.next().executionId() if prior_executions.hasNext() else -1
    )

    def get_physical_plans():
        plans = []
        executions = get_executions_newest_first()
        while (
            executions.hasNext()
            and (execution := executions.next()).executionId() > baseline_id
        ):
            plans.append(execution.physicalPlanDescription())
        assert plans
        return "\n".join(plans)

    return get_physical_plans
