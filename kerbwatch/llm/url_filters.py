"""Filter web pages by host and path rules, and propagate blocks to the aliases of blocked pages.

Addresses connected by redirects and canonical links, transitively and in either direction, are
treated as aliases of the same page. Only DataFrame functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from kerbwatch.llm import urls
from kerbwatch.llm.components import connected_components
from kerbwatch.operators.joins import broadcast_if_small, shuffled
from kerbwatch.session import materialize
from kerbwatch.staging import Staging

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest ``rule`` matching the ``host`` and ``path`` of each ``address``, with its ``ruling``."""
    rules = materialize(
        rules.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")).select(
            urls.extract_host(concat(lit("://"), "host")).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
            col("verdict").alias("ruling"),
        )
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    rule = concat("domain", "prefix")
    priority = struct(
        length(rule), col("ruling") == ALLOW, rule.alias("rule"), "ruling"
    )
    return (
        addresses.withColumn("domain", explode(domains))
        .join(broadcast_if_small(rules), "domain")
        .where(col("path").startswith(col("prefix")))
        .groupBy("address")
        .agg(F.max(priority).alias("best"))
        .select("address", "best.rule", "best.ruling")
    )


def _url_part_columns(url_column: str) -> list:
    extractors = {
        "address": urls.extract_address,
        "host": urls.extract_host,
        "path": urls.extract_path,
    }
    return [
        extract(col(url_column)).alias(name) for name, extract in extractors.items()
    ]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign a verdict to each row of ``page_id``, ``url`` and ``html``; other columns are ignored.

    A rule (see ``RULE_SCHEMA``) matches URLs on its host or any subdomain by path prefix. The longest
    matching rule wins, and allow wins ties. Rules without a host or a valid verdict are ignored.
    A page with no matching rule is blocked if a rule blocks one of its aliases and none explicitly allows
    one; otherwise it is allowed. Aliases need not appear in ``pages``. They come from canonical links
    and meta refresh tags, from URL normalization (``www.``, index pages, tracking parameters), and from
    a crawler's ``redirects`` table with ``url`` and ``target`` columns.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_class``, which is the
    minimum address among the aliases. A null URL or one without ``://`` has an empty host and path,
    no rule and no aliases, and is allowed. Duplicate rows are preserved; empty inputs are supported.
    """
    url = col("url")
    with Staging(pages.sparkSession) as staging:
        targets = urls.extract_declared_aliases(col("html").cast("string")).alias(
            "targets"
        )
        parsed_pages = staging.temporary(
            pages.select(
                "page_id", url.cast("string"), *_url_part_columns("url"), targets
            )
        )
        aliases = parsed_pages.select("url", explode("targets").alias("target"))
        if redirects is not None:
            aliases = aliases.union(redirects.select("url", "target"))
        aliases = staging.temporary(
            aliases.withColumn("target", urls.resolve_url(url, col("target")))
        )

        edges = parsed_pages.select(
            "address", urls.normalize_address(url).alias("alias")
        ).union(
            aliases.select(
                urls.extract_address(url), urls.extract_address(col("target"))
            )
        )
        components = connected_components(edges).withColumnRenamed("node", "address")
        components = components.union(
            components.select("component", "component").distinct()
        )
        alias_parts = aliases.select(
            explode(array("url", "target")).alias("url")
        ).select(*_url_part_columns("url"))
        matches = _match_longest_rules(
            parsed_pages.select(alias_parts.columns).union(alias_parts), rules
        )
        addresses = matches.join(shuffled(components), "address", "full")
        addresses = staging.temporary(
            addresses.withColumn("alias_class", coalesce("component", "address"))
        )

        # Staging both join sides lets Spark split partitions skewed by a large alias class or a frequent address.
        blocked_classes = staging.temporary(
            addresses.groupBy("alias_class")
            .agg(bool_and(col("ruling") == BLOCK).alias("blocked"))
            .where("blocked")
        )
        verdicts = addresses.join(shuffled(blocked_classes), "alias_class", "left")
        return staging.result(
            parsed_pages.join(shuffled(verdicts), "address", "left").select(
                "page_id",
                "host",
                "path",
                "rule",
                coalesce("ruling", when(col("blocked"), BLOCK), lit(ALLOW)).alias(
                    "verdict"
                ),
                coalesce("alias_class", "address").alias("alias_class"),
            )
        )
