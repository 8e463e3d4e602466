"""What the many short tasks of a fit cost beyond their arithmetic."""

import gc
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from tabwright.models import boosting, workers
from tabwright.models.forest_arrays import packed, unpack_column
from tabwright.models.tree_arrays import BoostingSettings


@pytest.fixture
def swept_objects():
    gc.unfreeze()
    yield len(gc.get_objects())
    gc.unfreeze()


def test_a_forest_task_leaves_little_for_the_collection_after_it(swept_objects):
    assert list(unpack_column(packed([1, 2]))) == [1, 2]
    assert len(gc.get_objects()) < swept_objects / 10


def test_work_is_pickled_once_however_often_it_is_sent(swept_objects):
    sent = []

    class Seven:
        def __reduce__(self):
            sent.append(self)
            return int, (7,)

    seven = Seven()
    work = workers.pickled_once(lambda factor: seven * factor)
    assert [cloudpickle.loads(cloudpickle.dumps(work))(n) for n in (1, 2)] == [7, 14]
    assert len(sent) == 1


def test_blocks_travel_as_small_records_and_come_back_whole():
    table = np.arange(90_000.0).reshape(3, -1)
    block = {
        "table": table,
        "turned": table.T,
        "none": np.zeros(0, np.uint64),
        "odd": table > 7,
    }
    records = list(workers.sliced([block, block]))
    assert max(map(len, records)) < 2**16
    first, second = workers.reassemble_blocks(records)
    for name, array in block.items():
        np.testing.assert_array_equal(first[name], array, strict=True)
        np.testing.assert_array_equal(second[name], array, strict=True)


@pytest.mark.parametrize("side_by_side, tasks", [(1, [12, 24]), (6, [2, 14])])
def test_the_tasks_of_a_pass_fill_whole_waves(side_by_side, tasks):
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    settings = BoostingSettings(1, 1, side_by_side=side_by_side)
    assert [
        boosting._task_count(cluster, n * 10**8, settings) for n in (2, 13)
    ] == tasks
