"""Allow or block pages by host and path rules, using a sort-merge range join.

Reversing a host's labels turns domain matching into prefix matching: the key of `blog.example.net`
is `net.example.blog.`, which falls in the range of `net.example.`, itself nested in that of `net.`.
A first prefix join finds the rule hosts matching each page. A second finds the matching rule paths
under each of those hosts. Rules are never broadcast or collected per host, so there is no limit on
their number. Everything is a DataFrame expression.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.frames import materialize_and_release_shuffle
from flowsieve.llm.prefix_join import join_matching_prefixes
from flowsieve.runtime import Saved

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url_col: str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; '' if absent."""
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PATTERN, 1)
    )


def url_path(url_col: str = "url") -> Column:
    """Extract the path, from the end of the host to `?` or `#`; '' if absent."""
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply `rules` (host, path, verdict) to `pages` (page_id, url).

    A rule matches its host and all subdomains if its path is a prefix of the page's. The longest
    match takes precedence, with ties broken by the longer host and then by `block`. Returns for
    each row: `page_id`, `host`, `path`, the selected `rule` as host plus path, and its `verdict`.
    Unmatched pages get a null `rule` and the `default` verdict.

    A URL that is null or has no `://` has an empty host and path, and matches no rule. A null rule
    path is treated as empty, and rules without a host or verdict are ignored. Duplicate rows and
    null IDs pass through, and other columns are ignored.
    """
    distinct_rules = materialize_and_release_shuffle(
        rules.where("host != '' AND verdict IS NOT NULL")
        .groupBy(
            _lower_ascii(F.col("host")).alias("host"),
            F.expr("coalesce(path, '') AS path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    ).frame
    pages_with_hosts = _with_rule_hosts(pages, distinct_rules)
    page_cols = ["page_id", "host", "path"]
    best_matches = _with_best_rule(pages_with_hosts, distinct_rules).select(
        *page_cols, "best"
    )
    return best_matches.unionByName(
        pages_with_hosts.frame.where("size(stack) = 0").select(page_cols),
        allowMissingColumns=True,
    ).select(
        *page_cols,
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host() -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))


def _with_rule_hosts(pages: DataFrame, rules: DataFrame) -> Saved:
    """Add each page's matching rule hosts as `stack` and a unique row ID as `salt`."""
    keyed_pages = pages.select(
        "page_id", url_host().alias("host"), url_path().alias("path")
    )
    keyed_pages = keyed_pages.withColumns(
        {"key": _reversed_host(), "salt": F.xxhash64("page_id", "path")}
    )
    host_prefixes = rules.select(
        _reversed_host().alias("prefix"), F.col("host").alias("value")
    ).distinct()
    joined = join_matching_prefixes(Saved(keyed_pages, pages.count()), host_prefixes)
    return materialize_and_release_shuffle(
        joined.drop("key").withColumn("salt", F.monotonically_increasing_id())
    )


def _with_best_rule(pages_with_hosts: Saved, rules: DataFrame) -> DataFrame:
    """Return the pages that match a rule host, each with its `best` matching rule, if any."""
    keyed_pages = pages_with_hosts.frame.withColumn(
        "rule_host", F.explode("stack")
    ).selectExpr(
        "page_id", "host", "path", "salt", "concat(rule_host, '?', path) AS key"
    )
    rule_priority = F.struct(
        F.expr("length(host) + length(path) AS length"),
        F.expr("length(host) AS host_length"),
        F.expr("concat(host, path) AS rule"),
        "verdict",
    )
    path_prefixes = rules.select(
        F.expr("concat(host, '?', path) AS prefix"), rule_priority.alias("value")
    )
    return (
        join_matching_prefixes(Saved(keyed_pages, pages_with_hosts.rows), path_prefixes)
        .groupBy("salt", "page_id", "host", "path")
        .agg(F.max(F.array_max("stack")).alias("best"))
    )
