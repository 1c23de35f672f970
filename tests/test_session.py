"""Where stateful jobs keep their files."""

from types import SimpleNamespace

from staffwise.session import checkpoint_root, new_state_dir


class FakeConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


def fake_session(conf, context_dir=None):
    calls = []
    ctx = SimpleNamespace(getCheckpointDir=lambda: calls[-1] if calls else context_dir, setCheckpointDir=calls.append)
    return SimpleNamespace(conf=FakeConf(conf), sparkContext=ctx), calls


def test_uses_the_configured_folder():
    spark, calls = fake_session({"spark.checkpoint.dir": "hdfs://shared/ckpt/"})
    assert checkpoint_root(spark) == "hdfs://shared/ckpt" and calls == []


def test_uses_the_context_folder_when_set_there():
    spark, calls = fake_session({}, context_dir="/shared/ctx")
    assert checkpoint_root(spark) == "/shared/ctx" and calls == []


def test_falls_back_under_the_warehouse_once():
    spark, calls = fake_session({"spark.sql.warehouse.dir": "s3a://lake/warehouse"})
    root = checkpoint_root(spark)
    assert root == "s3a://lake/warehouse/_staffwise_checkpoints" and calls == [root]
    assert checkpoint_root(spark) == root and len(calls) == 1
    a, b = new_state_dir(spark, "job"), new_state_dir(spark, "job")
    assert a.startswith(root + "/job/") and a != b
