"""Parse ad hosts from a blocklist in hosts-file format.

The *simple* parser takes one field per line verbatim and determines ``is_ad`` in the gold table. The *full* parser
also handles comments, tabs, uppercase and multiple hosts per line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.functions.text import split_list_items, lower_ascii
from linkatlas.functions.urls import domain_suffixes, host_to_site
from linkatlas.operators.geo import get_latest_dns_lookups
from linkatlas.operators.joins import lookup_join


def _parse_simple_host() -> Column:
    second_field = F.get(F.split(F.substring_index("line", ",", 1), " "), 1)
    return F.when(~F.col("line").startswith("#"), second_field)


def _parse_all_hosts() -> Column:
    tokens = split_list_items(lower_ascii(F.substring_index("line", "#", 1)))
    names = F.transform(tokens, lambda token: F.regexp_replace(token, r"\.\z", ""))
    return F.array_distinct(
        F.filter(names, lambda name, index: (index > 0) & ~name.isin("", "localhost"))
    )


def parse_simple_ad_hosts(lines: DataFrame) -> DataFrame:
    """Extract each line's ``host`` with the simple parser, keeping duplicates."""
    return lines.select(_parse_simple_host().alias("host")).filter(
        F.col("host").isNotNull()
    )


def get_blocklisted_sites(lines: DataFrame, output_col: str = "site") -> DataFrame:
    """Return the distinct hosts found by the full parser as ``output_col``."""
    return lines.select(F.explode(_parse_all_hosts()).alias(output_col)).distinct()


def summarize_blocklist_hosts(lines: DataFrame) -> DataFrame:
    """Count lines per host with the full parser, and flag the hosts that the simple parser also finds."""
    occurrences = lines.select(
        F.explode(_parse_all_hosts()).alias("host"), F.lit(False).alias("plain")
    )
    occurrences = occurrences.unionByName(
        parse_simple_ad_hosts(lines).withColumn("plain", F.lit(True))
    )
    hosts = occurrences.groupBy("host").agg(
        F.count_if(~F.col("plain")).alias("line_count"), F.max("plain").alias("plain")
    )
    return hosts.filter(F.col("line_count") > 0)


def find_unflagged_ad_hosts(
    labelled_hosts: DataFrame, lines: DataFrame, dns_lookups: DataFrame
) -> DataFrame:
    """Find hosts not flagged as ads that match the fully parsed blocklist by site ('listed'), parent domain
    ('subdomain') or DNS alias ('alias').

    Each host's candidate names are ranked in that order, so a single join finds the highest-priority match.
    """
    blocklist = get_blocklisted_sites(lines, "listed_host")
    aliases = get_latest_dns_lookups(dns_lookups).select(
        "host", F.posexplode("aliases").alias("rank", "listed_host")
    )
    alias_matches = lookup_join(aliases, blocklist, "listed_host", "left_semi").groupBy(
        F.col("host").alias("site")
    )
    alias_matches = alias_matches.agg(F.min_by("listed_host", "rank").alias("alias"))

    hosts = labelled_hosts.filter(~F.col("is_ad")).withColumn(
        "site", host_to_site("primary_link")
    )
    hosts = lookup_join(hosts, alias_matches, "site").withColumn(
        "domains", domain_suffixes(F.col("site"))
    )
    group_cols = ["primary_link", "frequency", "category", "alias_rank"]
    candidates = hosts.withColumn("alias_rank", F.array_size("domains")).select(
        *group_cols,
        F.posexplode(F.array_append("domains", F.col("alias"))).alias(
            "rank", "listed_host"
        )
    )
    best_matches = (
        lookup_join(candidates, blocklist, "listed_host", "left_semi")
        .groupBy(*group_cols)
        .agg(
            F.min_by("listed_host", "rank").alias("listed_host"),
            F.min("rank").alias("rank"),
        )
    )
    rank = F.col("rank")
    reason = (
        F.when(rank == 0, "listed")
        .when(rank < F.col("alias_rank"), "subdomain")
        .otherwise("alias")
    )
    return best_matches.select(
        "primary_link", reason.alias("reason"), "listed_host", "frequency", "category"
    )
