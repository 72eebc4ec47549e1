"""Point-in-time blocklist filtering of web captures as of fetch time, entirely in the JVM.

The blocklist is a change log of ``entry``, ``action`` and ``listed_on``. An entry is a host with an
optional path, such as ``example.org/forum``, and also matches subdomains and subpaths. An action is
``block``, ``allow`` or ``remove``, and applies from the start of its UTC day until the entry's next
action. Hosts are case-insensitive and paths are case-sensitive. Scheme, user, port, query, fragment
and empty path segments are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    lead,
    lit,
    lower,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    unix_seconds,
)
from pyspark.sql.types import TimestampType

from riskloom.llm.documents import pack_passthrough_columns, restore_passthrough_columns
from riskloom.operators.joins import Lookup

# Ordered from lowest to highest precedence.
ACTIONS = ["remove", "allow", "block"]

_SCHEME_AND_USER = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
# Captures the host and path of a URL. The scheme is optional.
_URL_PATTERN = _SCHEME_AND_USER + r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals in which each entry blocks or allows.

    ``valid_to`` is null for open-ended intervals. Rows without a host, a date or a known action are
    ignored, and duplicates count once. If an entry has several actions on one day, only the one
    with the highest precedence applies, which limits its history to one row per day.
    """
    labels = _host_labels("entry")
    segments = _path_segments("entry")
    parsed_entries = entries.select(
        _entry_key(labels, segments).alias("entry"),
        size(labels).alias("labels"),
        size(segments).alias("segments"),
        _to_utc_date(entries, "listed_on").alias("valid_from"),
        array_position(lit(ACTIONS), lower("action")).cast("int").alias("strength"),
    ).filter("labels > 0 AND valid_from IS NOT NULL AND strength > 0")
    daily_actions = parsed_entries.groupBy(
        "entry", "labels", "segments", "valid_from"
    ).agg(element_at(lit(ACTIONS), F.max("strength")).alias("action"))
    next_change = lead("valid_from").over(
        Window.partitionBy("entry").orderBy("valid_from")
    )
    return daily_actions.withColumn("valid_to", next_change).filter(
        "action != 'remove'"
    )


def screen_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the entries that were valid as of ``fetched_at``.

    The longest host match takes precedence, then the longest path match. Every row is returned with
    ``blocked`` and the best match's ``list_entry``, ``list_action`` and ``listed_on`` (null if
    nothing matches). These overwrite input columns with the same name.

    A URL that is null or has no host matches nothing. A capture without a fetch time uses the
    latest state of the list. Duplicate rows get the same result, URLs may be of any length, and an
    empty list blocks nothing. High-volume hosts are cheap because each distinct host, path and day
    is evaluated once, with paths truncated to the deepest listed path.
    """
    intervals = Lookup.of(validity_intervals(entries))
    max_labels, max_segments = intervals.table.agg(
        F.max("labels"), F.max("segments")
    ).first()
    join_key = struct(
        reverse(F.slice(reverse(_host_labels("url")), 1, max_labels or 0)).alias(
            "labels"
        ),
        F.slice(_path_segments("url"), 1, max_segments or 0).alias("segments"),
        coalesce(_to_utc_date(captures, "fetched_at"), expr("DATE '9999-12-31'")).alias(
            "day"
        ),
    )
    fetched_at_type = captures.select("fetched_at").dtypes[0][1]
    keyed_df = pack_passthrough_columns(
        captures, url="string", fetched_at=fetched_at_type
    ).withColumn("place", join_key)

    candidates = (
        keyed_df.select("place")
        .distinct()
        .select("*", _explode_lookup_keys().alias("entry"))
    )
    decision = struct("labels", "segments", "entry", "action", "valid_from")
    best_matches = (
        intervals.attach(candidates, ["entry"], "inner")
        .filter(
            "valid_from <= place.day AND (valid_to IS NULL OR place.day < valid_to)"
        )
        .groupBy("place")
        .agg(F.max(decision).alias("decision"))
    )
    output_columns = {
        "url": "url",
        "fetched_at": "fetched_at",
        "blocked": col("decision.action").eqNullSafe("block"),
        "list_entry": col("decision.entry"),
        "list_action": col("decision.action"),
        "listed_on": col("decision.valid_from"),
    }
    return restore_passthrough_columns(
        Lookup.of(best_matches).attach(keyed_df, ["place"]), captures, output_columns
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures that ``screen_captures`` blocks and return the rest unchanged."""
    packed_df = pack_passthrough_columns(
        captures, url="string", fetched_at=captures.select("fetched_at").dtypes[0][1]
    )
    allowed_df = screen_captures(packed_df, entries).filter("NOT blocked")
    return restore_passthrough_columns(
        allowed_df, captures, {"url": "url", "fetched_at": "fetched_at"}
    )


def _host_labels(url_column: str) -> Column:
    host = lower(regexp_extract(coalesce(url_column, lit("")), _URL_PATTERN, 1))
    return array_remove(split(host, r"\."), "")


def _path_segments(url_column: str) -> Column:
    return array_remove(
        split(regexp_extract(coalesce(url_column, lit("")), _URL_PATTERN, 2), "/"), ""
    )


def _entry_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _explode_lookup_keys() -> Column:
    """Explode ``place`` into one lookup key per combination of host suffix and path prefix."""
    labels = col("place.labels")
    segments = col("place.segments")
    host_suffixes = transform(labels, lambda _, i: F.slice(labels, i + 1, size(labels)))
    path_prefixes = transform(
        sequence(lit(0), size(segments)), lambda n: F.slice(segments, 1, n)
    )
    keys = transform(
        host_suffixes,
        lambda host: transform(path_prefixes, lambda path: _entry_key(host, path)),
    )
    return explode(flatten(keys))


def _to_utc_date(df: DataFrame, column: str) -> Column:
    """Convert a date or timestamp column to a UTC date, regardless of the session time zone."""
    if isinstance(df.select(column).schema[0].dataType, TimestampType):
        return date_from_unix_date(floor(unix_seconds(column) / 86_400).cast("int"))
    return col(column).try_cast("date")
