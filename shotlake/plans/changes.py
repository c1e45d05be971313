"""What every month's imports changed in the merged shots, so that tables built on them can follow without a rebuild."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import MapType

from shotlake.operators import dedup
from shotlake.operators import flatten as fl
from shotlake.operators.joins import bounded_broadcast
from shotlake.plans.imports import MERGED_SHOT_COLUMNS
from shotlake.plans.ingest import VERSION, ImportStore
from shotlake.session import run_folder
from shotlake.sources import reports as rep
from shotlake.sources.tables import read_table

CHANGES = "merged_shot_changes"


def _month_number(time: str) -> Column:
    """A timestamp's month in UTC, whatever the session's time zone, as a number such as 202403."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("bigint")


def net_changes(signed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that came ('added') and went ('removed') on balance, per batch, with ``change``.

    ``signed`` has rows over ``columns`` with their batch in ``_import_version`` and 1 or -1 in ``_sign``.
    Of equal rows, as many are returned as their number grew or fell. NULL
    equals NULL, NaN equals NaN, and the order within a map does not matter.
    """
    maps = {f.name for f in signed.schema.fields if isinstance(f.dataType, MapType)}
    compared = [F.sort_array(F.map_entries(c)).alias(c) if c in maps else F.col(c) for c in columns]
    net = signed.select(VERSION, "_sign", *compared).groupBy(VERSION, *columns).agg(F.sum("_sign").alias("_n")).filter("_n != 0")
    change = F.when(F.col("_n") > 0, F.lit("added")).otherwise(F.lit("removed"))
    values = [F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in columns]
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_n"))).alias("_copy")
    return net.select(VERSION, change.alias("change"), *values, copies).drop("_copy")


def merge_changes(store: ImportStore, after: int) -> DataFrame:
    """What each batch later than ``after`` changed in the merged regular shots.

    Only strokes of which these batches brought or replaced a row are merged
    again, each at the batches at which its rows changed, so what is shuffled
    follows the batches and not the store.
    """
    ended = F.col("_until").isNotNull()
    rows = store.lifetimes("shot_rows").filter(~ended | (F.col("_until") > after))
    rows = rows.withColumn("_from", F.greatest("_from", F.lit(after)))
    moved = rows.filter(ended | (F.col("_from") > after))
    strokes = bounded_broadcast(moved.filter("stroke_id is not null").select("stroke_id").distinct())
    rivals = rows.join(strokes, "stroke_id", "left_semi")

    # The batches at which a stroke's rows change, each with the next one (0: none so far).
    times = rivals.select("stroke_id", F.explode(F.array_compact(F.array("_from", "_until"))).alias("_at")).distinct()
    following = F.lead("_at", 1, 0).over(Window.partitionBy("stroke_id").orderBy("_at"))
    times = bounded_broadcast(times.withColumn("_next", following))
    present = rivals.join(times, "stroke_id").filter((F.col("_at") >= F.col("_from")) & (~ended | (F.col("_at") < F.col("_until"))))
    kept = dedup.merge_shots(present.drop("_from", "_until"), within=["_at", "_next"])

    alone = moved.filter("stroke_id is null").withColumn("_at", F.col("_from")).withColumn("_next", F.coalesce("_until", F.lit(0)))
    held = kept.select("_at", "_next", *MERGED_SHOT_COLUMNS).unionByName(alone.select("_at", "_next", *MERGED_SHOT_COLUMNS))
    ends = F.array(F.struct(F.col("_at").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("_next").alias("at"), F.lit(-1).alias("sign")))
    signed = held.withColumn("_end", F.explode(ends)).filter(F.col("_end.at") > after)
    return net_changes(signed.select(F.col("_end.at").alias(VERSION), F.col("_end.sign").alias("_sign"), *MERGED_SHOT_COLUMNS),
                       MERGED_SHOT_COLUMNS)


def import_months(store: ImportStore, payloads: DataFrame, earlier_shot_rows: DataFrame) -> None:
    """Import the landings of all months (UTC) after the last one imported, and store what each month changed.

    Every month is a batch, numbered like 202403, but months imported by one
    call are written together: a long history costs one pass. A month
    is imported when it is over; importing it again changes nothing.
    ``earlier_shot_rows`` are the store's rows before its first batch.
    """
    if not store.has("shot_rows"):
        rows = store.append("shot_rows", earlier_shot_rows, 0)
        store.append(CHANGES, rows.limit(0).select(F.lit("added").alias("change"), *MERGED_SHOT_COLUMNS), 0)
    # The rejects are written first and the changes last. Months that a failed call left unfinished are written again.
    begun, done = store.last_batch("rejects"), store.last_batch(CHANGES)
    if begun > done:
        _import_after(store, payloads.filter(_month_number("landed_at") <= begun), done)
    _import_after(store, payloads, max(begun, done))


def _import_after(store: ImportStore, payloads: DataFrame, last: int) -> None:
    if last:
        year, month = divmod(last, 100)
        start = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc)
        payloads = payloads.filter(F.col("landed_at") >= F.lit(start))
    newest = payloads.select(F.max(_month_number("landed_at"))).first()[0]
    if newest is None:
        return
    month = _month_number("landed_at")
    store.append("rejects", rep.rejected_documents(payloads).withColumn(VERSION, month), newest)
    accepted = rep.with_acceptance(payloads).filter("accepted").drop("accepted")
    landings = store.append("landings", accepted.withColumn(VERSION, month), newest)
    shots = fl.flatten_shots(rep.current_documents(landings, per=[month]))
    store.append("shot_rows", shots.withColumn(VERSION, _month_number("imported_at")), newest)
    store.append("report_versions", landings.select("report_id", month.alias(VERSION)).distinct(), newest)
    store.append(CHANGES, merge_changes(store, last), newest)


def merged_shot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that each month's imports took away from the merged shots or brought in, read from the stored changes."""
    store = ImportStore(spark, run_folder(spark, "monthly_import"))
    import_months(store, read_table(spark, folder, "report_payloads"), read_table(spark, folder, "shot_rows"))
    month = F.format_string("%04d-%02d", F.floor(F.col(VERSION) / 100), F.col(VERSION) % 100)
    return store.segments(CHANGES).select(month.alias("month"), "change", *MERGED_SHOT_COLUMNS)
