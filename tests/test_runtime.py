import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from leafledger import runtime
from leafledger.sources import folders, maps, workbooks


def list_checkpoint_dirs(spark, label):
    return list(Path(spark.conf.get(runtime.CHECKPOINT_SETTING)).glob(f"{label}-*"))


def test_scratch_scope_removes_only_its_own_checkpoints(spark):
    outer_df = runtime.materialize(spark.range(3), "outside")
    with runtime.scratch_scope(spark):
        runtime.in_parallel(
            spark, [lambda: runtime.materialize(outer_df, "inside")] * 2
        )
        assert len(list_checkpoint_dirs(spark, "inside")) == 2
    assert (list_checkpoint_dirs(spark, "inside"), outer_df.count()) == ([], 3)


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "any")


def test_task_count_scales_with_input_size(spark):
    task_counts = [
        runtime.choose_task_count(spark.range(n_rows)) for n_rows in (1, 10**10, 10**15)
    ]
    assert task_counts == [1, 8 * 10**10 // runtime.MAX_TASK_BYTES, runtime.MAX_TASKS]


def test_large_input_is_not_repartitioned(spark):
    large_df = spark.range(10**10)
    assert runtime.repartition_small_input(large_df, ["id"]) is large_df


def test_parallel_actions_inherit_isolated_local_properties(spark):
    context = spark.sparkContext

    def get_and_overwrite_label():
        inherited = context.getLocalProperty("label")
        context.setLocalProperty("label", "changed")
        return inherited

    context.setLocalProperty("label", "caller")
    assert runtime.in_parallel(spark, [get_and_overwrite_label] * 20) == ["caller"] * 20


@pytest.mark.parametrize(
    "task",
    [
        workbooks.xlsx.unpack_batches,
        maps.shp.unpack_batches,
        folders.list_folders_and_empty_files,
    ],
)
def test_tasks_unpickle_without_package_installed(task):
    script = "import pickle, sys; sys.modules['leafledger'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task), check=True
    )
