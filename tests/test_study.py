"""The study build: a new build replaces the old one, and its tables equal the jobs'."""

import pytest

from compare import same_rows
from folders import data_root
from panelwright import jobs
from panelwright.plans import study


def test_newest_finished_build_is_read(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path / "study")
    first = jobs.study_build(spark, root, out)
    assert first.count() == 19
    with pytest.raises(Exception, match="repeated key"):
        jobs.study_build(spark, data_root("odd"), out)
    again = jobs.study_build(spark, root, out)
    assert same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in first.collect()]) is None
    for table in ("aid_tidy", "regime_class", "rated_map"):
        want = getattr(jobs, table)(spark, root)
        got = study.read_table(spark, out, table)
        assert got.columns == want.columns
        assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
