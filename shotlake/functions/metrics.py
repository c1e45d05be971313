"""Metric, unit, date and club expressions over shot rows."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Miles per hour in one metre per second; the monitor stores speeds in m/s.
MPH_PER_MPS = 2.23694

# How the numeric type names that schema_of_variant reports begin; no other type name begins so.
_NUMERIC_VARIANT = ["BIG", "DEC", "DOU", "FLO", "INT", "SMA", "TIN"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_nan(c) -> Column:
    """NaN becomes NULL so averages and extremes skip it."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def metric(bag, key: str) -> Column:
    """The value of one metric from a map column; a missing key, NULL or NaN is NULL."""
    return null_nan(_col(bag).getItem(key))


def mph(c) -> Column:
    """Metres per second to miles per hour; NULL stays NULL."""
    return _col(c) * F.lit(MPH_PER_MPS)


def variant_is_number(v) -> Column:
    """True when a variant holds a JSON number (not text, boolean, null or nested)."""
    return F.coalesce(F.substring(F.schema_of_variant(_col(v)), 1, 3).isin(_NUMERIC_VARIANT), F.lit(False))


def variant_number(v) -> Column:
    """A variant as double when it holds a JSON number, else NULL."""
    v = _col(v)
    return F.when(variant_is_number(v), F.try_variant_get(v, "$", "double"))


def variant_text(v, path: str) -> Column:
    """A field as text; numbers keep their JSON spelling, nested values their JSON text."""
    return F.try_variant_get(_col(v), path, "string")


def variant_field_number(v, path: str) -> Column:
    """A numeric field of a variant, NULL when absent, null, text or nested."""
    return variant_number(F.try_variant_get(_col(v), path, "variant"))


def numeric_bag(v, path: str) -> Column:
    """The numeric entries of a JSON object as ``map<string,double>``.

    Nested values, text, booleans and nulls are left out; an absent or null
    object gives an empty map.
    """
    m = F.try_variant_get(_col(v), path, "map<string,variant>")
    kept = F.map_filter(m, lambda k, x: variant_is_number(x))
    typed = F.transform_values(kept, lambda k, x: F.try_variant_get(x, "$", "double"))
    return F.coalesce(typed, F.create_map().cast("map<string,double>"))


_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"
_ISO_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
             r"(Z|[+-][0-9]{2}:?[0-9]{2})?$")


def parse_date(c) -> Column:
    """ISO date text (optionally followed by a time) to DATE; NULL when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.substring(c, 1, 10).try_cast("date"))


def parse_local_time(c) -> Column:
    """ISO timestamp text as local wall-clock time: the offset is dropped, not applied.

    Fractional seconds are kept. Text that is not a full ISO date and time,
    or names an impossible date, gives NULL.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r"(Z|[+-][0-9]{2}:?[0-9]{2})$", "")
    return F.when(c.rlike(_ISO_TIME), stripped.try_cast("timestamp_ntz"))


def club_category(c) -> Column:
    """Club family by the first matching substring of the lower-cased name.

    The rules are ordered: 'driver' or '1w' is Driver, then any 'w' is a
    fairway wood (wedges land here too), 'h' or 'rescue' a hybrid, 'i' an
    iron, 'p' a putter, anything else Other; a missing name is Unknown.
    """
    low = F.lower(_col(c))
    return (
        F.when(_col(c).isNull(), F.lit("Unknown"))
        .when(low.contains("driver") | low.contains("1w"), F.lit("Driver"))
        .when(low.contains("w"), F.lit("Fairway Woods"))
        .when(low.contains("h") | low.contains("rescue"), F.lit("Hybrids"))
        .when(low.contains("i"), F.lit("Irons"))
        .when(low.contains("p"), F.lit("Putter"))
        .otherwise(F.lit("Other"))
    )
