"""Session helpers: the shared scratch folder and shipping the package once."""

from __future__ import annotations

from ragloom import session


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = session.scratch_path(spark, "x"), session.scratch_path(spark, "x")
    assert first != second and first.startswith(root + "/ragloom/x-")


def test_package_is_shipped_once_per_application(spark):
    session.ship_package(spark)
    session.ship_package(spark)
    assert spark.sparkContext.applicationId in session._SHIPPED
    out = spark.range(4).repartition(2).mapInPandas(
        lambda frames: (f.assign(ok=__import__("ragloom").__name__ == "ragloom") for f in frames),
        "id long, ok boolean").collect()
    assert all(r["ok"] for r in out)
