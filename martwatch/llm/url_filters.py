"""Point-in-time blocklist filtering of captured URLs.

The blocklist is a log of timestamped entries that block, allow or remove a pattern. Entries are converted to validity
intervals, and an as-of join finds the intervals that contain each capture's fetch time. Both steps use range
partitioning and carry one summary row between ranges, so a skewed host with a third of the captures or entries is
spread over many tasks, and no capture is ever joined to all entries for its host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.llm.columns import bind_once, pack_passthrough_columns
from martwatch.operators.execution import materialize
from martwatch.operators.joins import adaptive_join
from martwatch.operators.ordering import slice_all_groups, with_next, with_previous

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
RULE_COLUMNS = ("pattern", "action", "category", "valid_from", "valid_to")

# Scheme, user, host (group 1), port and path (group 2); all but the host are optional.
_URL = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?+(\[[^\]]*+\]|[^/\\?#:\s]*+)(?::\d*+)?+([^?#]*+)"


def _host_labels(url: Column) -> Column:
    """Split the host into lowercase labels, dropping a leading `www`. An IP address is a single label."""
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url, _URL, 1)), r"^(?:www)?\.++|(?<!\.)\.++$", ""
    )
    return F.when(host.rlike(r"^\[|^[0-9.]++$"), F.array(host)).when(
        host != "", F.split(host, r"\.++")
    )


def _path_segments(url: Column) -> Column:
    """Split the path into percent-decoded segments, resolving `.` and `..`."""
    path = F.rtrim(F.regexp_extract(url, _URL, 2))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    segments = F.filter(
        F.split(decoded, r"[/\\]"), lambda segment: ~segment.isin("", ".")
    )
    return F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.when(
        labels.isNotNull(), F.concat_ws("/", F.array_join(labels, "."), segments)
    )


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return the patterns that match a URL, from top-level domain to longest path, up to the blocklist's max depth."""

    def build_patterns(parts: Column) -> Column:
        labels, segments = parts[0], parts[1]

        def slice_lengths(items: Column, max_length: int) -> Column:
            return F.array_remove(
                F.sequence(F.lit(0), F.least(F.size(items), F.lit(max_length))), 0
            )

        domains = F.transform(
            slice_lengths(labels, max_labels),
            lambda n: F.array_join(F.slice(labels, -n, n), "."),
        )
        paths = F.transform(
            slice_lengths(segments, max_segments),
            lambda n: _build_pattern(labels, F.slice(segments, 1, n)),
        )
        return F.when(labels.isNotNull(), F.concat(domains, paths))

    return bind_once(F.array(_host_labels(url), _path_segments(url)), build_patterns)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build intervals (RULE_COLUMNS) from entries with `pattern`, `action`, `category`, `listed_at` and `expires_at`.

    A pattern is a domain, which also matches its subdomains, or a host and path, which also matches subpaths on that
    host. An entry is valid from `listed_at` until it expires or the next entry for its pattern supersedes it;
    `valid_to` is exclusive, and null if neither happens. Ties are broken by ACTIONS, then latest expiry, then greatest
    category. Entries are deduplicated, and those without a host, a date or a known action are ignored.
    """
    pattern = _build_pattern(
        _host_labels(F.col("pattern")), _path_segments(F.col("pattern"))
    )
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    deduped = (
        entries.filter(precedence > 0)
        .groupBy(pattern.alias("pattern"), F.col("listed_at").alias("valid_from"))
        .agg(
            F.max(
                F.struct(
                    precedence,
                    F.isnull("expires_at"),
                    "expires_at",
                    "category",
                    "action",
                )
            ).alias("entry")
        )
        .dropna()
    )
    history = with_next(
        *slice_all_groups(deduped, ["pattern"], ["valid_from"]),
        {"replaced_at": F.col("valid_from")}
    )
    intervals = history.select(
        "*", "entry.*", F.least("entry.expires_at", "replaced_at").alias("valid_to")
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    ).select(*RULE_COLUMNS)


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the applicable rule's RULE_COLUMNS and a `kept` flag to each capture, based on its `url` and `fetched_at`.

    The most specific rule from `build_validity_intervals` that matches the URL and is valid at fetch time applies, so
    an allowed path overrides a blocked domain. Scheme, user, port, query and fragment are ignored. `kept` is true
    unless the rule blocks the capture. If no rule applies, e.g. for a null timestamp or a URL without a host, the
    rule columns are null. Duplicate captures are preserved.
    """
    intervals = materialize(build_validity_intervals(entries))
    n_labels = F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))
    max_labels, max_segments = intervals.agg(
        F.max(n_labels), F.max(F.regexp_count("pattern", F.lit("/")))
    ).first()
    patterns = _covering_patterns(F.col("url"), max_labels or 0, max_segments or 0)
    join_keys = ["url", "fetched_at"]
    distinct_captures = captures.select(*join_keys).dropna().distinct()
    probes = distinct_captures.select(
        "*", F.posexplode(patterns).alias("specificity", "key")
    )
    rules = intervals.select(
        F.col("pattern").alias("key"),
        F.col("valid_from").alias("fetched_at"),
        F.struct(*RULE_COLUMNS).alias("rule"),
    )
    # Rule rows have a null URL, so they sort before captures with the same timestamp.
    timeline = slice_all_groups(
        probes.unionByName(rules, allowMissingColumns=True),
        ["key"],
        ["fetched_at", "url"],
    )
    matched_rules = (
        with_previous(*timeline, {"latest": F.col("rule")})
        .filter(
            "url IS NOT NULL AND latest IS NOT NULL AND (latest.valid_to IS NULL OR fetched_at < latest.valid_to)"
        )
        .groupBy(*join_keys)
        .agg(F.max_by("latest", "specificity").alias("rule"))
    )
    joined = adaptive_join(
        captures.select(
            *join_keys, pack_passthrough_columns(captures, [*RULE_COLUMNS, "kept"])
        ),
        matched_rules,
        join_keys,
    )
    return joined.select(
        "row.*", "rule.*", (~F.col("rule.action").eqNullSafe("block")).alias("kept")
    )
