"""Session sizing and the command line."""

import os
import subprocess
import sys

from panelwright.__main__ import job_names
from panelwright.session import checkpoint_root, materialize, remove_stages, scale_conf, scratch_path


def test_scale_conf_sizes_partitions_from_input():
    conf = scale_conf(input_bytes=100 << 40, executor_cores=8, executors=1000)
    # A twentieth of the input is shuffled, in partitions of 256 MB, in three waves at least.
    assert int(conf["spark.sql.shuffle.partitions"]) == 3 * 8 * 1000
    few = scale_conf(input_bytes=100 << 40, executor_cores=8, executors=100)
    assert int(few["spark.sql.shuffle.partitions"]) == (100 << 40) // 20 // (256 << 20)
    small = scale_conf(input_bytes=1 << 30, executor_cores=8, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 3 * 8 * 1000


def test_submitted_settings_survive():
    script = ("from panelwright.session import build_session; s = build_session(); "
              "print('GOT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[3] --conf spark.sql.shuffle.partitions=77 pyspark-shell",
                        "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=120)
    assert "GOT local[3] 77" in out.stdout, out.stderr[-500:]


def test_command_line_lists_every_job():
    names = job_names()
    for job in ("aid_tidy", "analysis_panel", "restriction_effect_model", "rated_map"):
        assert job in names
    assert "materialize" not in names and "scratch_path" not in names


def test_stored_stages_can_be_removed(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    remove_stages(spark)
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    result = scratch_path(spark, "result")
    materialize(spark.range(5)).write.parquet(result)
    added = {name.split("-")[0] for name in set(os.listdir(root)) - before}
    assert added == {"stage", "result"}
    remove_stages(spark)
    assert {f"{root}/{name}" for name in set(os.listdir(root)) - before} == {result.removeprefix("file:")}
    assert spark.read.parquet(result).count() == 5
