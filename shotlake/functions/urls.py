"""Link expressions: harvesting, query parameters, tracking tokens and group ids."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A web link as the importer recognises it: scheme, then a run of '!', ASCII '$'..'_' or 'a'..'z'.
# Commas, brackets, dots and '%' are taken in; space, '"', '#', '~' and '{' end the link.
LINK_PATTERN = r"https?://[!$-_a-z]+"

# The literal that introduces each shot-group id in a multi-group report link.
GROUP_ID_MARKER = "sgos%5B%5D="


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def harvest(text) -> Column:
    """All links in a text, in order, repeats kept (an array)."""
    return F.regexp_extract_all(_col(text), F.lit(LINK_PATTERN), 0)


def query_part(url) -> Column:
    """The text after the first '?' up to any '#'; empty when there is none."""
    return F.regexp_extract(_col(url), r"^[^?#]*\?([^#]*)", 1)


def query_params(url) -> Column:
    """The query's ``name=value`` pairs as an array of structs, both URL-decoded ('+' is a space).

    Pairs without '=' are skipped, as form decoding skips them.
    """
    pairs = F.split(query_part(url), "&")
    with_eq = F.filter(pairs, lambda p: p.contains("="))
    return F.transform(with_eq, lambda p: F.struct(
        F.try_url_decode(F.substring_index(p, "=", 1)).alias("name"),
        F.try_url_decode(F.regexp_extract(p, r"^[^=]*=(.*)$", 1)).alias("value")))


def first_param(url, name: str) -> Column:
    """The first non-blank decoded value of one query parameter (case-sensitive name)."""
    hits = F.filter(query_params(url), lambda kv: (kv["name"] == F.lit(name))
                    & (F.length(F.trim(kv["value"])) > 0))
    return F.get(hits, 0)["value"]


def report_id_of(url) -> Column:
    """Report id of a report link: parameter ``ReportId``, else ``r``, else NULL."""
    return F.coalesce(first_param(url, "ReportId"), first_param(url, "r"))


def host_of(url) -> Column:
    """The host of a link, lower-cased; NULL when it has no scheme."""
    h = F.regexp_extract(_col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1)
    return F.when(F.length(h) > 0, F.lower(h))


def token_destination(url) -> Column:
    """Destination written inside a mail tracking link, NULL when the token does not decode.

    The ``p`` parameter is URL-safe base64 (padding optional) of a JSON
    object whose own ``p`` field is JSON text holding the destination
    ``url``. A token with any other character, such as ``+`` or ``/``, does not decode.
    """
    token = F.regexp_extract(_col(url), r"[?&]p=([^&#]*)", 1)
    std = F.translate(token, "-_", "+/")
    padded = F.rpad(std, (F.ceil(F.length(std) / 4) * 4).cast("int"), "=")
    text = F.try_to_binary(padded, F.lit("base64")).cast("string")
    dest = F.get_json_object(F.get_json_object(text, "$.p"), "$.url")
    return F.when(token.rlike("^[A-Za-z0-9_-]+={0,2}$"), dest)


def group_ids(url) -> Column:
    """Shot-group ids named in a link, in order: whatever follows each marker, up to the next '&'."""
    return F.regexp_extract_all(_col(url), F.lit(f"{GROUP_ID_MARKER}([^&]+)"), 1)
