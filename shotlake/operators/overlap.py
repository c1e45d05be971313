"""Which reports hold the same strokes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shotlake.operators.joins import bounded_broadcast
from shotlake.session import work_root

# Reports of one stroke that a task pairs with each other; more are split into blocks.
BLOCK_REPORTS = 1000


def report_overlap(rows: DataFrame, block: int = BLOCK_REPORTS) -> DataFrame:
    """Per pair of reports with a common stroke id: how many they share and how many each holds.

    ``report_a`` is the smaller id. Repeats within a report count once and
    NULL stroke ids never match.

    Whole sessions repeat, so most strokes occur in exactly the same reports
    as others. Strokes are first grouped by their set of reports (told by its size and a 128-bit
    hash), and one stroke of each group is paired for all of them. The reports of a stroke are dealt to blocks, and each pair of blocks
    is joined on its own, so a stroke in very many reports is split over tasks.
    """
    work_root(rows.sparkSession)
    held = rows.filter("stroke_id is not null").select("report_id", "stroke_id").distinct().checkpoint(eager=True)
    sizes = held.groupBy("report_id").agg(F.count(F.lit(1)).alias("strokes")).checkpoint(eager=True)
    n = F.count(F.lit(1))
    reports = held.groupBy("stroke_id").agg(n.alias("n"), F.bit_xor(F.xxhash64("report_id")).alias("h1"),
                                            F.bit_xor(F.xxhash64(F.lit(1), "report_id")).alias("h2")).filter("n > 1")
    alike = reports.groupBy("n", "h1", "h2").agg(F.min("stroke_id").alias("stroke_id"), n.alias("weight"))
    alike = alike.select("stroke_id", "weight", F.expr(f"(n - 1) div {block} + 1").alias("blocks")).checkpoint(eager=True)

    own = F.pmod(F.xxhash64("report_id"), F.col("blocks"))
    member = held.join(alike, "stroke_id").withColumn("own", own)
    # A report meets the later blocks as first of the pair of blocks, the earlier ones and its own as second.
    first = member.select("stroke_id", "weight", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"),
                          F.col("report_id").alias("a"))
    second = member.select("stroke_id", F.explode(F.sequence(F.lit(0).cast("bigint"), "own")).alias("i"), F.col("own").alias("j"),
                           F.col("report_id").alias("b"))
    pairs = first.join(second, ["stroke_id", "i", "j"]).filter("i < j and a <> b or a < b")
    shared = pairs.groupBy(F.least("a", "b").alias("report_a"), F.greatest("a", "b").alias("report_b")).agg(F.sum("weight").alias("shared"))
    side = lambda x: bounded_broadcast(sizes.select(F.col("report_id").alias(f"report_{x}"), F.col("strokes").alias(f"strokes_{x}")))
    return shared.join(side("a"), "report_a").join(side("b"), "report_b").select("report_a", "report_b", "shared", "strokes_a", "strokes_b")
