from tallyspark.session import checkpoint_dir_if_unset, checkpoint_root


def test_named_checkpoint_folder_is_kept(spark, tmp_path):
    current = checkpoint_root(spark)
    assert checkpoint_dir_if_unset(spark, str(tmp_path / "other")) == current
    assert "other" not in spark.sparkContext.getCheckpointDir()


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace as Fake

    import pytest
    for master, fails in (("local[2]", False), ("spark://host:7077", True)):
        named = []
        context = Fake(master=master, getCheckpointDir=lambda: named[-1] if named else None, setCheckpointDir=named.append,
                       getConf=lambda: Fake(get=lambda key: None))
        session = Fake(sparkContext=context, conf=Fake(get=lambda key: "file:/tmp/warehouse"))
        if fails:
            with pytest.raises(ValueError, match="spark.checkpoint.dir"):
                checkpoint_root(session)
        else:
            assert checkpoint_root(session).startswith("file:/tmp/warehouse")
