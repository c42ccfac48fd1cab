"""The shared work folder and written intermediate tables."""

from riffbase import jobs
from riffbase.session import OUTPUT_DIR, checkpoint_root, materialise, output_root, publish, run_folder
from riffbase.sources.tables import save_table


def test_checkpoint_root_follows_the_session_setting(spark, tmp_path):
    sc = spark.sparkContext
    previous = sc.getCheckpointDir()
    try:
        sc.setCheckpointDir(str(tmp_path / "shared"))
        root = checkpoint_root(spark)
        assert str(tmp_path / "shared") in root
        a, b = run_folder(spark, "job"), run_folder(spark, "job")
        assert a != b and a.startswith(root + "/riffbase/job/") and b.startswith(root + "/riffbase/job/")
    finally:
        if previous:
            sc.setCheckpointDir(previous)


def test_materialise_keeps_rows_and_cuts_lineage(spark, tmp_path):
    sc = spark.sparkContext
    previous = sc.getCheckpointDir()
    try:
        sc.setCheckpointDir(str(tmp_path / "shared"))
        df = spark.range(0, 1000).selectExpr("id", "id % 7 as k").groupBy("k").count()
        written = materialise(df)
        assert sorted(map(tuple, written.collect())) == sorted(map(tuple, df.collect()))
        plan = written._jdf.queryExecution().analyzed().toString()
        assert "Range" not in plan and "Aggregate" not in plan
        assert any((tmp_path / "shared").rglob("*"))
    finally:
        if previous:
            sc.setCheckpointDir(previous)


def test_readers_see_the_last_complete_run(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR, str(tmp_path))
    try:
        for run, rows in (("one", 3), ("two", 5)):
            folder = f"{output_root(spark, 'job')}/{run}"
            save_table(spark.range(rows), folder, "numbers")
            if run == "two":  # saved, but not yet published
                assert jobs.saved_table(spark, "job", "numbers").count() == 3
            publish(spark, "job", folder)
            assert jobs.saved_table(spark, "job", "numbers").count() == rows
    finally:
        spark.conf.unset(OUTPUT_DIR)
