"""Training runs that stop and go on."""

from __future__ import annotations

from cohortkit.plans.learning_jobs import FederatedRun


def test_resumed_run_finds_saved_rounds_behind_a_path_with_a_scheme(spark, sf001, tmp_path):
    out = f"file://{tmp_path}/run"
    first = FederatedRun(spark, sf001, rounds=2, steps=1, out_dir=out)
    assert first.saved_rounds() == []
    first.run(until=1)
    assert first.saved_rounds() == [1]
    rows = first.run().groupBy("round", "scope", "metric").count().collect()
    assert {r["round"] for r in rows} == {1, 2}
    assert all(r["count"] == 1 for r in rows)
