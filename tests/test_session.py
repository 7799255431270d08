from types import SimpleNamespace

import pytest

from newssift.session import configure, temporary_settings
from newssift.sources.topic import FolderTopic
from newssift.sources.workspace import scratch_path
from newssift.streaming.articles import start_deduplication
from newssift.streaming.runner import StreamRun
from tests.support import message, messages


def test_configure_preserves_existing_session_settings(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with temporary_settings(spark, {config_key: "7m"}):
        assert configure(spark).conf.get(config_key) == "7m"


def test_stream_state_settings_do_not_leak_into_session(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.restore(messages(spark, [message(1)]))
    original_conf = spark.conf.getAll
    run = StreamRun(f"{tmp_path}/checkpoint", state_partitions=2)
    start_deduplication(topic, f"{tmp_path}/output", run).awaitTermination()
    assert spark.conf.getAll == original_conf
    assert len(list(tmp_path.glob("checkpoint/state/0/*/1.changelog"))) == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
