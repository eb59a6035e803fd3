from sightrank.session import RECOMMENDED_CONF, checkpoint_dir, work_path


def test_checkpoint_dir_comes_from_the_session(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured
    assert checkpoint_dir(spark) == configured


def test_work_paths_are_unique_and_under_the_checkpoint_dir(spark):
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b
    assert a.startswith(checkpoint_dir(spark).rstrip("/") + "/")


def test_recommended_settings_are_applied(spark):
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        assert spark.conf.get(key) == RECOMMENDED_CONF[key]
