"""Allow or block pages by URL, and propagate blocks to alias URLs of the same content.

Uses only Spark built-in functions, and never collects links or connected components to the
driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    struct,
    transform,
    when,
)

from revmatch.llm.frames import null_safe_join, stored
from revmatch.llm.text import ascii_lower, null_to_empty
from revmatch.llm.urls import (
    normalize_url,
    extract_alias_links,
    domain_suffixes,
    extract_host,
    extract_path,
    resolve_url,
)
from revmatch.operators.components import connected_components

RULES_SCHEMA = "host string, path string, verdict string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `host`, `path`, `rule` and `verdict` for each page (`page_id`, `url`, `html`).

    A rule has a `host`, `path` and `verdict` (allow or block). It matches URLs on that host or any
    subdomain whose path starts with the rule's path. The longest match wins, and allow wins ties.

    Canonical links, meta redirects and the crawler's `redirects` (`url`, `target`) form an
    undirected alias graph. A page with no matching rule is blocked if it is connected to a blocked
    URL, crawled or not; `blocked_alias` is the lexicographically smallest such URL. An explicit
    allow takes precedence: blocks do not propagate to or through an allowed URL.

    All other pages are allowed. A URL that is null or lacks `://` has an empty host and path and no
    aliases, null HTML has no links, and duplicate rows get the same verdict.
    """
    links = extract_alias_links("html").alias("links")
    targets = transform("links", lambda link: resolve_url(col("url"), link)).alias(
        "targets"
    )
    crawled = stored(
        pages.select("page_id", "url", links).select("page_id", "url", targets)
    )
    aliases = crawled.select("url", explode("targets").alias("target"))
    if redirects is not None:
        aliases = aliases.union(redirects.select("url", "target"))

    alias_urls = aliases.select(explode(array("url", "target")).alias("url")).distinct()
    page_urls = crawled.select("page_id", "url", lit(True).alias("is_page"))
    urls = page_urls.unionByName(alias_urls, allowMissingColumns=True)
    url_verdicts = stored(
        _with_matching_rule(urls, rules)
        .withColumn("address", normalize_url("url"))
        .drop("url")
    )

    def select_addresses(verdict: str, col_name: str) -> DataFrame:
        return (
            url_verdicts.filter(col("verdict") == verdict)
            .select("address")
            .distinct()
            .toDF(col_name)
        )

    edges = aliases.select(
        normalize_url("url").alias("a"), normalize_url("target").alias("b")
    )
    for endpoint in edges.columns:
        edges = null_safe_join(
            edges, select_addresses("allow", endpoint), [endpoint], "left_anti"
        )
    components = stored(connected_components(edges)).toDF("address", "component")
    blocked_components = (
        components.join(select_addresses("block", "address"), "address")
        .groupBy("component")
        .agg(F.min("address").alias("blocked_alias"))
    )
    blocked_urls = null_safe_join(
        components, blocked_components, ["component"], "inner"
    ).drop("component")

    blocked_alias = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce(
        "verdict", when(blocked_alias.isNull(), "allow").otherwise("block")
    )
    page_verdicts = null_safe_join(
        url_verdicts.filter("is_page"), blocked_urls, ["address"]
    )
    verdict_cols = verdict.alias("verdict"), blocked_alias.alias("blocked_alias")
    return page_verdicts.select("page_id", "host", "path", "rule", *verdict_cols)


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `host`, `path`, and the best-matching `rule` with its `verdict`.

    Rules are joined to the distinct hosts by domain, so the blocklist can be arbitrarily large.
    """
    domain = ascii_lower("host")
    prefix = null_to_empty("path")
    rule_name = concat(domain, prefix)
    rule = struct(
        length(rule_name).alias("length"),
        (col("verdict") == "allow").alias("allows"),
        rule_name.alias("name"),
        prefix.alias("prefix"),
        "verdict",
    )
    valid_rules = rules.filter(
        col("verdict").isin("allow", "block") & (col("host") != "")
    )
    rules_by_domain = valid_rules.select(domain.alias("domain"), rule.alias("rule"))

    parsed = urls.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    hosts = (
        parsed.select("host")
        .distinct()
        .withColumn("domain", explode(domain_suffixes("host")))
    )
    rules_by_host = (
        null_safe_join(hosts, rules_by_domain, ["domain"], "inner")
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )

    def matches_path(candidate: Column) -> Column:
        return col("path").startswith(candidate["prefix"])

    best_match = array_max(F.filter("rules", matches_path))
    match_cols = {"rule": best_match["name"], "verdict": best_match["verdict"]}
    return (
        null_safe_join(parsed, rules_by_host, ["host"])
        .withColumns(match_cols)
        .drop("rules")
    )
