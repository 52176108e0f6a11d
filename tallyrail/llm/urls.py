"""Rule-based URL filtering that propagates blocks to redirects and canonical aliases.

Uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    translate,
    when,
)

from tallyrail.llm.components import connected_components, with_component
from tallyrail.llm.frames import WorkingTables

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:"

# Also match comments and scripts so that any tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?\s*([^"'\s]+)"""


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` to pages (url, html).

    ``rules`` are rows (verdict, host, path) with the verdict ``allow`` or ``block``. A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest match wins,
    and ties go to ``allow``. Rules containing a null or any other verdict are ignored.

    URLs are aliases if they are connected in any direction by ``redirects`` (source, target), meta
    refresh tags or canonical links, including through URLs not in ``pages``. A URL with no matching
    rule is blocked if any alias is, and ``blocked_alias`` holds the lexicographically smallest such
    alias. An explicit allow takes precedence: that URL stays allowed and blocks do not propagate
    through it.

    All rows are preserved, including duplicates, and empty input produces empty output. A URL that
    is null or lacks ``://`` has an empty host and path, no rule and no alias, and is allowed. Null
    or empty HTML declares no aliases, and HTML is never truncated. Existing columns with the output
    names are overwritten.
    """
    tables = WorkingTables(pages.sparkSession, "url-aliases")
    links = declared_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = links.select(
        *(_normalise_url(col(endpoint)).alias(endpoint) for endpoint in links.columns)
    )
    links = tables.save("links", links.dropna().distinct())

    linked_addresses = links.select(explode(array("source", "target")).alias("address"))
    addresses = (
        linked_addresses.union(pages.select(_normalise_url(col("url"))))
        .dropna()
        .distinct()
    )
    address_rules = tables.save("ruled", _select_matching_rules(addresses, rules))

    allowed = address_rules.filter("verdict = 'allow'").select("address")
    for endpoint in ("source", "target"):
        links = links.join(allowed.toDF(endpoint), endpoint, "left_anti")
    components = tables.save(
        "classed", with_component(address_rules, "address", connected_components(links))
    )
    blocked_components = components.filter("verdict = 'block'").groupBy("component")
    blocked_components = tables.save(
        "blocks", blocked_components.agg(F.min("address").alias("blocked_alias"))
    )
    tables.discard("links", "ruled")

    verdicts = components.join(blocked_components, "component", "left").filter(
        "rule is not null or blocked_alias is not null"
    )
    url = col("page.url")
    blocked_alias = when(col("decided.rule").isNull(), col("decided.blocked_alias"))
    alias_verdict = when(blocked_alias.isNull(), "allow").otherwise("block")
    new_columns = {
        "host": host_of(url),
        "path": path_of(url),
        "rule": col("decided.rule"),
        "verdict": coalesce("decided.verdict", alias_verdict),
        "blocked_alias": blocked_alias,
    }
    join_condition = _normalise_url(url) == col("decided.address")
    joined = (
        pages.drop(*new_columns)
        .alias("page")
        .join(verdicts.alias("decided"), join_condition, "left")
    )
    return joined.select(
        "page.*", *(column.alias(name) for name, column in new_columns.items())
    )


def declared_aliases(pages: DataFrame) -> DataFrame:
    """Extract (source, target) pairs from canonical links and meta refresh tags in page HTML."""
    tags = regexp_extract_all(col("html").cast("string"), lit(_HEAD_TAGS), 1)
    page_tags = pages.select("url", explode(tags).alias("tag"))
    raw_href = concat(
        regexp_extract("tag", _CANONICAL, 1), regexp_extract("tag", _REFRESH, 1)
    )
    hrefs = page_tags.select(
        "url", replace(raw_href, lit("&amp;"), lit("&")).alias("href")
    )
    target = _resolve_url(col("url"), col("href"))
    return hrefs.filter("href != ''").select("url", target).toDF("source", "target")


def host_of(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return _lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def _lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _normalise_url(url: Column) -> Column:
    """Reduce a URL to host, path and query, since scheme and fragment do not identify a page."""
    path_and_query = regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return when(host_of(url) != "", concat(host_of(url), path_and_query))


def _resolve_url(base: Column, href: Column) -> Column:
    """Resolve a possibly relative ``href`` against the ``base`` URL."""
    origin = regexp_extract(base, "^[^/]*//[^/?#]*", 0)
    base_dir = regexp_extract(path_of(base), "(?s)^(.*)/", 1)
    absolute_path = when(href.startswith("/"), href).otherwise(
        concat(base_dir, lit("/"), href)
    )
    segments = split(regexp_extract(absolute_path, "^/([^?#]*)", 1), "/")

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = regexp_extract(path, "(?s)^(.*)/", 1)
        child = concat(path, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", path).otherwise(child)

    trailing_slash = when(element_at(segments, -1).isin(".", ".."), "/").otherwise("")
    query = regexp_extract(href, "(?s)[?#].*", 0)
    return (
        when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), concat(regexp_extract(base, _SCHEME, 0), href))
        .when(href.startswith("#"), base)
        .when(href.startswith("?"), concat(origin, path_of(base), href))
        .otherwise(
            concat(
                origin,
                aggregate(segments, lit(""), apply_segment),
                trailing_slash,
                query,
            )
        )
    )


def _select_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``address`` with its best matching ``rule`` and ``verdict``, or nulls if none.

    Each host suffix is used as an equi-join key, so this scales to millions of rules.
    """
    valid_rules = rules.filter(col("verdict").isin("allow", "block")).select(
        "verdict",
        _lower(col("host")).alias("rule_host"),
        col("path").alias("rule_path"),
    )
    parts = addresses.select(
        "address",
        regexp_extract("address", "^[^/?]*", 0).alias("host"),
        regexp_extract("address", "^[^/?]*([^?]*)", 1).alias("path"),
    )
    depths = sequence(lit(1), size(split("host", r"\.")))
    suffixes = parts.withColumn("depth", explode(depths)).selectExpr(
        "address", "path", "substring_index(host, '.', -depth) as suffix"
    )
    join_condition = expr("suffix = rule_host and startswith(path, rule_path)")
    matches = suffixes.join(valid_rules, join_condition, "left").withColumn(
        "rule", concat("rule_host", "rule_path")
    )
    best_match = expr(
        "max(struct(length(rule), verdict = 'allow', rule, verdict)) as best"
    )
    return (
        matches.groupBy("address")
        .agg(best_match)
        .select("address", "best.rule", "best.verdict")
    )
