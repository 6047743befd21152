"""Allow or block URLs by host and path rules, using only DataFrame operations.

Reversing domain labels turns ``www.example.com`` into ``com.example.www.``, making a host a prefix
of all its subdomains. One prefix match (:mod:`clickforge.llm.prefix_sweep`) finds the rule hosts
for each URL, and a second finds the matching paths for those hosts. The rule count is unlimited.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.prefix_sweep import match_prefixes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules_df`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's; a null path matches any path. The longest rule wins,
    with ties going to the longer host and then to ``block``. Rules with a null host or an unknown
    verdict are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Pages are deduplicated on ID, host and path.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_urls_df = pages_df.select(id_col, _lowercase_host(host), path).toDF(
        "id", "host", "path"
    )
    resolved_rules_df = (
        rules_df.filter(F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _lowercase_host(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )

    rule_hosts_df = resolved_rules_df.select(
        _reverse_host("host").alias("key"), F.col("host").alias("entry")
    )
    host_matches_df = (
        match_prefixes(
            parsed_urls_df.withColumn("key", _reverse_host("host")),
            rule_hosts_df.distinct(),
        )
        .select("id", "host", "path", F.explode_outer("stack").alias("ruled"))
        .withColumn("key", F.coalesce(_path_key("ruled"), F.lit("")))
    )
    rule = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("tie"),
        rule.alias("rule"),
        "verdict",
    )
    rule_paths_df = resolved_rules_df.select(
        _path_key("host").alias("key"), ranked_rule.alias("entry")
    )
    return (
        match_prefixes(host_matches_df.drop("ruled"), rule_paths_df)
        .groupBy("id", "host", "path")
        .agg(F.max(F.try_element_at("stack", F.lit(-1))).alias("best"))
        .select(
            F.col("id").alias("page_id"),
            "host",
            "path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host(host_col: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _path_key(host_col: str) -> Column:
    """Concatenate host and path with a delimiter that cannot appear in either."""
    return F.concat(host_col, F.lit("?"), "path")
