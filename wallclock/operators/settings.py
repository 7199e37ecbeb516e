"""Which Spark settings differ between runs, and how long the runs took under each value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOT_SET = "(not set)"


def settings_comparison(environments: DataFrame, runs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per workload, property that differs among its runs, and value: the runs and their median length.

    Runs without a property count under '(not set)'. They are never listed for each property:
    with a workload's runs ranked by length, the places of those that have the property tell
    which places the median of the others has.
    """
    known = runs.filter("algo is not null").select("run_id", "algo").join(bounds.filter("wall_ms is not null").select("run_id", "wall_ms"), "run_id")
    known = known.join(environments.select("run_id").distinct(), "run_id")
    by_length = Window.partitionBy("algo").orderBy("wall_ms", "run_id")
    ranked = known.withColumns({"place": F.row_number().over(by_length) - 1, "all_runs": F.count("*").over(Window.partitionBy("algo"))})

    given = environments.select("run_id", F.explode("properties").alias("property", "value")).filter(F.col("value") != NOT_SET).distinct()
    given = given.join(ranked, "run_id")
    keys = ["algo", "property"]
    logged = given.groupBy(*keys, "value").agg(F.count("*").alias("runs"), F.median(F.col("wall_ms") / 1000).alias("median_wall_s"))

    having = given.select(*keys, "place", "all_runs").distinct()
    of_property = Window.partitionBy(*keys)
    lacking = having.select(
        *keys, (F.col("all_runs") - F.count("*").over(of_property)).alias("runs"),
        (F.col("place") - F.row_number().over(of_property.orderBy("place")) + 1).alias("lacking_before"),
    ).filter("runs > 0")
    lower, upper = F.expr("(runs - 1) div 2"), F.expr("runs div 2")
    place = lambda nth: nth + F.count_if(F.col("lacking_before") <= nth)
    middle = lacking.groupBy(*keys, "runs").agg(F.array(place(lower), place(upper)).alias("places"))
    middle = middle.select(*keys, "runs", F.explode("places").alias("place")).join(ranked.select("algo", "place", "wall_ms"), ["algo", "place"])
    unset = middle.groupBy(*keys, "runs").agg(F.avg(F.col("wall_ms") / 1000).alias("median_wall_s")).withColumn("value", F.lit(NOT_SET))

    every = logged.unionByName(unset).withColumn("values", F.count("*").over(of_property))
    return every.filter("values > 1").select(*keys, "value", "runs", "median_wall_s")
