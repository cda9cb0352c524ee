"""The task count scales with the input size."""

from jobloom.operators import task_sizes
from jobloom.operators.skew import input_bytes
from jobloom.session import get_task_count
from jobloom.workspace import materialize


def test_task_count_scales_with_input_and_conf_is_restored(spark, monkeypatch):
    input_df = materialize(spark.range(10_000))
    original_conf = spark.conf.getAll
    monkeypatch.setattr(task_sizes, "TASK_BYTES", input_bytes(input_df) // 50)
    with task_sizes.limit_task_size(input_df):
        assert get_task_count(spark) in (50, 51)
    assert spark.conf.getAll == original_conf
