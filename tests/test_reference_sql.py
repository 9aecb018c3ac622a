"""Every job with reference SQL equals it on the small and the dirty tables."""

import os

import pytest

from funnelchain.plans import jobs, pipeline
from funnelchain.plans.reference_sql import BY_QUERY
from tests.compare import compare

JOBS = {name: getattr(jobs, name) for name in BY_QUERY}


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("data_dir", _dirs())
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, name, data_dir):
    assert compare(JOBS[name](spark, data_dir), data_dir, BY_QUERY[name]) is None


def test_end_to_end_equals_parts_and_resumes(spark, tmp_path):
    data_dir = _dirs()[0]
    out = str(tmp_path / "run")
    first = pipeline.end_to_end_run(spark, data_dir, out).collect()
    again = pipeline.end_to_end_run(spark, data_dir, out).collect()
    assert sorted(first) == sorted(again)
    assert compare(
        pipeline.end_to_end_run(spark, data_dir, out).select("state", "purchase_prob", "drop_prob"),
        data_dir,
        BY_QUERY["global_absorption"],
    ) is None
    assert os.path.exists(os.path.join(out, "reports", "segments", "new_repeat", "absorption_probabilities.csv"))
