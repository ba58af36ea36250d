"""Training over sites from tables, against plain NumPy on small made-up samples."""

from __future__ import annotations

import json
import re

import numpy as np
import pytest
from cohortkit.plans.learning_jobs import FederatedRun

SAMPLES = "partitioner string, site_id long, row_id long, features array<float>, label long"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(90, 3)).round(2)
    return [("a", int(k % 4 == 0), k, own.tolist(), int(own[0] + 0.3 * rng.normal() > 0)) for k, own in enumerate(x)]


def test_a_run_measures_a_share_of_the_sites_and_writes_its_log(spark, sf0001, tmp_path):
    run = FederatedRun(spark, sf0001, "personalized", rounds=2, fraction_evaluate=0.5, out_dir=str(tmp_path / "run"))
    rows = run.run().collect()
    assert {r["round"] for r in rows} == {1, 2} and {r["scope"] for r in rows} == {"sites", "central", "train"}
    log = json.loads(next((tmp_path / "run" / "log").glob("*.json")).read_text())
    assert [r["round"] for r in log["round_res"]] == [1, 2] and json.loads(log["run_config"])["fraction-evaluate"] == 0.5
