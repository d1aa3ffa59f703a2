"""Point-in-time matching of crawl captures against URL blocklists and allowlists.

Each list is a change log with ``list_name``, ``entry``, ``action`` and ``effective_at`` columns. An
entry is a host, which also matches its subdomains, with an optional path, which also matches its
subpaths. ``block`` and ``allow`` apply until the entry's next change; ``remove`` ends the rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starplay.operators.joins import look_up
from starplay.operators.ordered import OrderedGroups
from starplay.session import checkpoint

# In ascending precedence, to break ties between changes to an entry at the same timestamp.
ACTIONS = ("remove", "allow", "block")

# Captures the host and path of a URL or of a list entry, which has no scheme.
_SCHEME_AND_USER = r"(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_URL_PATTERN = rf"^\s*{_SCHEME_AND_USER}(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"

_ENTRY_KEY = ["list_name", "entry"]

# Search tree fan-out: the number of interval start times a fetch is compared with per lookup.
STARTS_PER_NODE = 32


def _split_url_component(url: Column | str, group: int, separator: str) -> Column:
    component = F.regexp_extract(url, _URL_PATTERN, group)
    return F.array_remove(
        F.split(F.lower(component) if group == 1 else component, separator), ""
    )


def host_labels(url: Column | str) -> Column:
    """Return a URL's lowercase host labels, excluding user info, port and any trailing dot."""
    return _split_url_component(url, 1, r"\.")


def path_segments(url: Column | str) -> Column:
    """Return a URL's non-empty path segments, preserving case."""
    return _split_url_component(url, 2, "/")


def _format_entry(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert each change to a half-open validity interval ``[valid_from, valid_to)``.

    Each entry's intervals are numbered by ``interval_no``, and the last is open-ended. Changes with
    a null field, an unknown action or no host are dropped, and repeated changes are deduplicated.
    """
    actions = F.lit(list(ACTIONS))
    labels = host_labels("entry")
    valid_changes = changes.select(
        "list_name",
        F.when(F.size(labels) > 0, _format_entry(labels, path_segments("entry"))).alias(
            "entry"
        ),
        F.col("effective_at").alias("valid_from"),
        F.nullif(F.array_position(actions, F.col("action")), F.lit(0))
        .cast("int")
        .alias("rank"),
    ).dropna()
    strictest_action = F.element_at(actions, F.max("rank")).alias("action")
    deduplicated = valid_changes.groupBy(*_ENTRY_KEY, "valid_from").agg(
        strictest_action
    )
    history = OrderedGroups.split(deduplicated, _ENTRY_KEY, ["valid_from"])
    intervals = history.following("valid_to", F.col("valid_from"))
    return intervals.running_sums(interval_no=F.lit(1)).rows


def _join_matching_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each ``fetch`` to the entries that match its URL, regardless of validity interval."""
    entries = intervals.filter("interval_no = 1").select(*_ENTRY_KEY)
    # Cap host suffixes and path prefixes at the longest listed, since longer ones cannot match.
    max_sizes = (
        F.max(F.size(split_fn("entry"))) for split_fn in (host_labels, path_segments)
    )
    max_labels, max_segments = (
        F.lit(size or 1) for size in entries.agg(*max_sizes).first()
    )
    url_parts = {
        "labels": host_labels("fetch.url"),
        "segments": path_segments("fetch.url"),
    }
    suffix_lengths = F.sequence(F.lit(1), F.least(F.size("labels"), max_labels))
    prefix_lengths = F.sequence(F.lit(0), F.least(F.size("segments"), max_segments))
    host = F.expr("slice(labels, -suffix, suffix)")
    path = F.expr("slice(segments, 1, prefix)")
    specificity = F.struct("suffix", "prefix").alias("specificity")
    candidates = (
        fetches.withColumns(url_parts)
        .filter(F.size("labels") > 0)
        .withColumn("suffix", F.explode(suffix_lengths))
        .withColumn("prefix", F.explode(prefix_lengths))
        .select("fetch", _format_entry(host, path).alias("entry"), specificity)
    )
    return look_up(candidates, entries, "entry")


def _as_of_join(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each match to its entry's interval as of the fetch time, dropping matches with none.

    Each entry's interval start times form a search tree, usually a single node, traversed with one
    lookup per level. This avoids grouping matches by entry or joining them to all of its intervals.
    """
    max_intervals = intervals.agg(F.max("interval_no")).first()[0] or 0
    strides = [1]
    while strides[0] * STARTS_PER_NODE < max_intervals:
        strides.insert(0, strides[0] * STARTS_PER_NODE)
    fetched_at = F.col("fetch.fetched_at")
    index = F.col("interval_no") - 1
    num_started = F.size(
        F.filter("starts", lambda start: fetched_at.isNull() | (start <= fetched_at))
    )
    joined = checkpoint(matches).withColumn("node", F.lit(0).cast("long"))
    for stride in strides:
        node = F.floor(index / (stride * STARTS_PER_NODE)).alias("node")
        starts = F.array_sort(F.collect_list("valid_from")).alias("starts")
        nodes = checkpoint(
            intervals.filter(index % stride == 0).groupBy(*_ENTRY_KEY, node).agg(starts)
        )
        joined = look_up(joined, nodes, [*_ENTRY_KEY, "node"]).filter(num_started > 0)
        joined = joined.withColumn(
            "node", F.col("node") * STARTS_PER_NODE + num_started - 1
        ).drop("starts")
    return look_up(joined, intervals.withColumn("node", index), [*_ENTRY_KEY, "node"])


def flag_blocked_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``rulings`` columns based on each row's ``url`` and ``fetched_at``.

    Within each list, the most specific active entry applies: longest host first, then longest path.
    ``rulings`` contains that entry for each list, with its action and validity interval, and a
    capture is blocked if any action is ``block``. ``effective_at`` is inclusive. Captures with a
    null ``fetched_at`` use the latest lists, and those with no URL or host have no rulings.
    Duplicate rows and other columns are preserved; existing ``blocked`` and ``rulings`` columns
    are replaced.
    """
    intervals = checkpoint(build_validity_intervals(changes))
    fetch_key = F.struct("url", "fetched_at").alias("fetch")
    matches = _join_matching_entries(captures.select(fetch_key).distinct(), intervals)
    ruling = F.struct(*_ENTRY_KEY, "action", "valid_from", "valid_to")
    rulings_by_list = (
        _as_of_join(matches, intervals)
        .filter(F.col("action") != "remove")
        .groupBy("fetch", "list_name")
        .agg(F.max_by(ruling, "specificity").alias("ruling"))
    )
    rulings_by_fetch = rulings_by_list.groupBy("fetch").agg(
        F.array_sort(F.collect_list("ruling")).alias("rulings")
    )
    keyed_captures = captures.drop("blocked", "rulings").select(
        fetch_key, F.struct("*").alias("row")
    )
    rulings = F.coalesce("rulings", F.array())
    is_blocked = F.array_contains(rulings["action"], "block")
    return look_up(
        keyed_captures, checkpoint(rulings_by_fetch), "fetch", "left"
    ).select("row.*", is_blocked.alias("blocked"), rulings.alias("rulings"))
