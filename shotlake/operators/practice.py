"""Practice and tests of the same player side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shotlake.functions.metrics import null_nan, parse_date


def practice_between_tests(tests: DataFrame, shots: DataFrame) -> DataFrame:
    """Each player's test days with the score, its change, and the practice since the test before.

    ``tests`` has one row per test group (``player_name, date,
    combine_score``), ``shots`` one per practice shot (``player_name,
    group_date``). Rows without a player or a date that can be read take no
    part. Practice on a test's own day belongs to that test. Both sides are reduced to
    one row per player and day before they meet, so a player with very many shots stays small.
    """
    known = "player_name is not null and day is not null"
    scores = (tests.withColumn("day", parse_date("date")).filter(known).groupBy("player_name", "day")
              .agg(F.avg(null_nan("combine_score")).alias("score")).withColumn("test_day", F.col("day")))
    practised = (shots.withColumn("day", parse_date("group_date")).filter(known).groupBy("player_name", "day")
                 .agg(F.count(F.lit(1)).alias("shots")))
    # Every day belongs to the first test on it or after it.
    coming = Window.partitionBy("player_name").orderBy(F.unix_date("day")).rangeBetween(0, Window.unboundedFollowing)
    days = scores.unionByName(practised, allowMissingColumns=True).withColumn("test_day", F.min("test_day").over(coming))
    per_test = days.filter("test_day is not null").groupBy("player_name", "test_day").agg(
        F.max("score").alias("score"), F.coalesce(F.sum("shots"), F.lit(0)).alias("practice_shots"),
        F.count("shots").alias("practice_days"))
    earlier = Window.partitionBy("player_name").orderBy("test_day")
    return per_test.select("player_name", "test_day", "score", F.lag("test_day").over(earlier).alias("previous_test"),
                           (F.col("score") - F.lag("score").over(earlier)).alias("score_change"), "practice_shots", "practice_days")
