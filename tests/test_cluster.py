import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from shelfscope import cluster
from shelfscope.operators import components


def session_without_shared_folder(master):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, **{"conf.get.return_value": None})


def test_uses_configured_shared_dir():
    spark = Mock(**{"conf.get.return_value": "hdfs://cluster/shared/"})
    first_dir = cluster.new_run_dir(spark, "store")
    second_dir = cluster.new_run_dir(spark, "store")
    assert (
        first_dir.startswith("hdfs://cluster/shared/shelfscope/store-")
        and first_dir != second_dir
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=cluster.SHARED_DIR_CONFIG_KEY):
        cluster.get_shared_dir(session_without_shared_folder(master))


def test_local_mode_falls_back_to_temp_dir():
    spark = session_without_shared_folder("local[2]")
    cluster.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_checkpoint_is_computed_once(spark):
    nondeterministic_df = spark.range(5).selectExpr(
        "reflect('java.lang.System', 'nanoTime')"
    )
    checkpointed_df = cluster.checkpoint(nondeterministic_df)
    assert (
        checkpointed_df.select("*").collect() == checkpointed_df.select("*").collect()
    )


def test_function_pickled_by_value_loads_without_library():
    script = "import pickle, sys; sys.modules['shelfscope'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(
        cluster.pickle_by_value(components._find_partition_roots)
    )
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
