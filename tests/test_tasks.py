"""Work on large tables is dealt out over tasks of a bounded size."""

import re

from pyspark.sql import functions as F

from gridspark.functions import domain
from gridspark.operators import audits as au
from gridspark.operators import dispatch as di
from gridspark.operators import fleet as fl
from gridspark.operators import fleet_runs as fr
from gridspark.operators import forecast as fc
from gridspark.operators import tasks


def largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merit_order_of_many_plans_is_spread_over_tasks(spark):
    caps = spark.range(60).coalesce(1).select(
        F.col("id").alias("plan_id"), F.explode(F.array(*map(F.lit, domain.MODEL_YEARS))).alias("year"), F.lit("EFF").alias("demand"), F.lit("high").alias("co2"),
        F.lit(1.0).alias("requirement_gw"), *[F.lit(5.0).alias(di.cap_col(t)) for t in domain.TECHNOLOGIES])
    hours = spark.range(1, domain.HOURS_PER_WEEK + 1).select(F.lit(1).alias("week"), F.col("id").cast("int").alias("hour"))
    demand = hours.select(F.lit("EFF").alias("scenario"), F.lit(2015).alias("year"), "week", "hour", F.lit(30.0).alias("demand_gw"))
    availability = spark.createDataFrame([(1, t, 0.8) for t in domain.TECHNOLOGIES], "week int, technology string, availability double")
    inflows = spark.createDataFrame([(1, 100.0, 10.0)], "week int, lake_gwh double, weekly_gwh double")
    variable = spark.createDataFrame([(2015, "coal", "high", 7.0)], "year int, technology string, co2_path string, variable_cost double")

    slots = di.residual_frame(caps, hours.withColumns({"onshore": F.lit(0.3), "PV": F.lit(0.1)}), hours.withColumn("value_gw", F.lit(1.0)), demand)
    found = di.merit_order_dispatch(di.allocate_hydro(slots, availability, inflows), availability, variable)
    n = len(domain.MERIT_ORDER)
    assert found.count() == 60 * 18 * 1008 * n
    assert largest_task(found) < 1.5 * n * tasks.ROWS_PER_TASK


def test_hourly_plan_frame_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 5_000)
    capacity = spark.createDataFrame([(1, "EFF_low_high_40_high", "coal", 2015, 1.0, 0.0, 0.0)],
                                     "plan_id bigint, scenario_id string, technology string, year int, capacity_gw double, investment_gw double, retirement_gw double")
    dispatch = spark.createDataFrame([], "plan_id bigint, technology string, year int, week int, hour int, generation_gw double, reserve_gw double")
    pumping = spark.createDataFrame([], "plan_id bigint, year int, week int, hour int, pumping_gw double")
    plans = fl.plan_ids(capacity)
    frame = au.hourly_plan_frame(fl.plan_quantities(capacity, plans), plans, dispatch, pumping)
    assert frame.count() == 11 * 18 * 1008
    assert largest_task(frame) < 3 * tasks.ROWS_PER_TASK


def test_group_norms_meet_the_hours_without_a_shuffle_of_them(spark):
    hours = spark.range(100).select((F.col("id") % 3).alias("feed_id"), F.lit("wind").alias("technology"), F.col("id").cast("double").alias("x"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_text(fc.l2_normalize(hours, ["x"], fc.GROUP))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_weak_spots_are_counted_where_the_fleet_is(spark):
    costs = spark.createDataFrame([(1, "EFF_low_high_40_high", 20.0, 10.0, 10.0)], "fleet_id bigint, scenario_id string, cost_meur double, least_meur double, regret_meur double")
    found = fr.fleet_weak_spots(costs.select("fleet_id"), costs)
    assert found.first().hits == 1
    assert not re.search(r"hashpartitioning\(fleet_id#\d+L?, fixed", plan_text(found))
