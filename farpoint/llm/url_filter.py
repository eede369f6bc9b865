"""URL filtering against host and path lists, using a Bloom filter cascade instead of a join.

A URL's lookup keys combine its host's parent domains with its path prefixes, limited to the shapes
that occur in the lists. The cascade is exact over the set of all keys in the corpus, so pages are
evaluated without a shuffle, and a host with a third of all pages does not become a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.bloom_cascade import BloomCascade, CascadeTooLarge, digest
from farpoint.llm.columns import restore, nest_input_columns, text_or_empty
from farpoint.llm.tables import BROADCAST_BYTES, join_lookup, materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# The `kind` of blocklist entries. Rule entries use their verdict as the kind.
_BLOCKLIST_KIND = "listed"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def judge_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    blocklist_df: DataFrame | None = None,
    *,
    url_col: str = "url",
    max_filter_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each page's `host`, `path`, best matching `rule` (if any) and `verdict`.

    `rules_df` has a `host`, a `path` that is empty or starts with `/`, and a `verdict` of `allow`
    or `block`. A rule matches its host and all subdomains if its path is a prefix of the page's.
    The longest match (host and path concatenated) takes precedence; ties go to `block`, then to the
    rule whose name sorts last. If no rule matches, a page is blocked when its host or a parent
    domain is a `host` in `blocklist_df`, and allowed otherwise.

    The filters use 1 to 4 bytes per entry. Lists that exceed `max_filter_bytes` fall back to a
    join, with the same result.

    A null URL, or one without `://`, has an empty host and path. Entries with an empty host or a
    null field are ignored, and duplicate entries count once. Duplicate pages each get a verdict.
    Other columns pass through unless they share a name with an output column. Empty input produces
    empty output.
    """
    url = text_or_empty(url_col)
    df = nest_input_columns(pages_df, host=url_host(url), path=url_path(url))
    entries_df = materialize(_build_filter_entries(rules_df, blocklist_df))
    df = df.withColumn("keys", _keys(entries_df))
    digests = F.transform("keys", lambda key: digest(key))
    try:
        cascade = BloomCascade.build(
            entries_df.select(digest(F.col("key")).alias("digest")),
            df.select(F.explode(digests).alias("digest")),
            max_filter_bytes,
        )
    except CascadeTooLarge:
        df = _join_matches(df, entries_df)
    else:
        df = df.withColumn("found", cascade.members(pages_df.sparkSession, digests))
        df = df.withColumn("hits", F.filter("keys", lambda _, i: F.col("found")[i]))

    def rule_priority(key: Column) -> Column:
        return F.struct(
            F.length(key["name"]), key.kind.alias("kind"), key["name"].alias("name")
        )

    best_rule = F.array_max(
        F.transform(
            F.filter("hits", lambda key: key.kind != _BLOCKLIST_KIND), rule_priority
        )
    )
    fallback_verdict = F.when(F.size("hits") > 0, "block").otherwise("allow")
    df = df.withColumns(
        {
            "rule": best_rule["name"],
            "verdict": F.coalesce(best_rule["kind"], fallback_verdict),
        }
    )
    return restore(df, "host", "path", "rule", "verdict")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _build_join_key(kind: Column, host: Column, path: Column) -> Column:
    return F.struct(kind.alias("kind"), F.concat(host, path).alias("name"))


def _build_filter_entries(
    rules_df: DataFrame, blocklist_df: DataFrame | None
) -> DataFrame:
    """Return each entry's `key` and `shape` (kind, number of host labels, path length)."""
    entries_df = rules_df.select(F.col("verdict").alias("kind"), "host", "path")
    entries_df = entries_df.filter(F.col("kind").isin("allow", "block"))
    if blocklist_df is not None:
        entries_df = entries_df.union(
            blocklist_df.select(F.lit(_BLOCKLIST_KIND), "host", F.lit(""))
        )
    num_labels = F.size(F.split("host", r"\.")).alias("labels")
    path_length = F.length("path").alias("chars")
    return (
        entries_df.dropna()
        .filter("host != ''")
        .select(
            _build_join_key(
                F.col("kind"), _ascii_lower(F.col("host")), F.col("path")
            ).alias("key"),
            F.struct("kind", num_labels, path_length).alias("shape"),
        )
    )


def _keys(entries_df: DataFrame) -> Column:
    """Build the candidate lookup keys from a row's `host` and `path`."""
    # Safe to collect for any list size: hosts have at most 127 labels, paths a few hundred lengths.
    shapes = entries_df.agg(F.to_json(F.collect_set("shape"))).first()[0]
    shapes = F.from_json(
        F.lit(shapes), "array<struct<kind:string,labels:int,chars:int>>"
    )

    def build_key(shape: Column) -> Column:
        host = F.call_function("substring_index", "host", F.lit("."), -shape.labels)
        return _build_join_key(shape.kind, host, F.left("path", shape.chars))

    return F.transform(
        F.filter(shapes, lambda shape: shape.chars <= F.length("path")), build_key
    )


def _join_matches(df: DataFrame, entries_df: DataFrame) -> DataFrame:
    urls_df = df.select("host", "path", "keys").distinct()
    keys_df = urls_df.select("host", "path", F.explode_outer("keys").alias("key"))
    keys_df = keys_df.join(
        entries_df.select("key", F.col("key").alias("hit")).distinct(), "key", "left"
    )
    matches_df = materialize(
        keys_df.groupBy("host", "path").agg(F.collect_list("hit").alias("hits"))
    )
    return join_lookup(df, matches_df, ["host", "path"], df.columns[:1], small=False)
