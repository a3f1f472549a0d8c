"""Physical plans: pruned scans, size-checked broadcasts, no Python UDFs."""

from flightlake.plans import timeseries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_n1_timeseries_plan(spark, data_dir):
    df = timeseries.engine_n1_timeseries(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    frame_scan = [line for line in plan.splitlines() if "recorder_frames" in line][0]
    read = frame_scan[frame_scan.index("ReadSchema"):]
    assert read.count(":") <= 8, read


def test_wide_frames_are_joined_as_they_are_read(spark, data_dir):
    lines = _plan(timeseries.engine_timeseries(spark, f"{data_dir}/sf0.001")).splitlines()
    join = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "recorder_frames" in line)
    assert join < scan and not [line for line in lines[join:scan] if "- Project" in line]


def test_broadcast_bound_is_respected(spark, data_dir):
    # Over the bound the side is not broadcast; Spark's own estimate-based
    # broadcast is switched off so only the measured bound decides.
    auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("flightlake.broadcastBytes", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = timeseries.engine_n1_timeseries(spark, f"{data_dir}/sf0.001")
        plan = _plan(df)
        rows = df.count()
    finally:
        spark.conf.unset("flightlake.broadcastBytes")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert rows == timeseries.engine_n1_timeseries(spark, f"{data_dir}/sf0.001").count()
