"""Geolocate hosts to countries by top-level domain, or from the DNS and IP lookup logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkatlas.functions.addresses import (
    ipv4_to_long,
    is_ipv4_address,
    is_ipv4_cidr,
    network_prefix,
    parse_ip_response,
)
from linkatlas.functions.once import evaluate_once
from linkatlas.functions.urls import primary_link, extract_tld
from linkatlas.operators.asof import as_of_join
from linkatlas.operators.joins import lookup_join
from linkatlas.operators.ordered import (
    previous_non_null,
    running_row_number,
    add_running_aggregates,
)
from linkatlas.operators.skew import detect_hot_keys
from linkatlas.sizing import repartition_if_small
from linkatlas.sources.lookups import Lookups
from linkatlas.sources.scratch import keep

UNKNOWN_COUNTRY = "Unknown"


def _first_address() -> Column:
    return F.get("addresses", 0)


def get_tld_countries(tld_map: DataFrame) -> DataFrame:
    """Return the distinct valid (``tld``, ``country``) pairs. Several countries may share a TLD."""
    return (
        tld_map.filter(F.col("tld").isNotNull() & (F.col("country") != ""))
        .select("tld", "country")
        .distinct()
    )


def get_latest_dns_lookups(dns_lookups: DataFrame) -> DataFrame:
    """Return the ``outcome``, first ``address`` and ``aliases`` of each host's latest lookup, even if it failed."""
    return dns_lookups.groupBy("host").agg(
        F.max_by("outcome", "resolved_at").alias("outcome"),
        F.max_by(_first_address(), "resolved_at").alias("address"),
        F.max_by("aliases", "resolved_at").alias("aliases"),
    )


def _parse_ip_responses(responses: DataFrame) -> DataFrame:
    parsed = responses.select(
        "ip", "fetched_at", parse_ip_response("body").alias("reply")
    )
    return parsed.withColumn("reply", evaluate_once(F.col("reply"))).select(
        "ip",
        "fetched_at",
        F.col("reply").isNotNull().alias("is_valid"),
        F.upper("reply.country").alias("country_code"),
        "reply.network",
    )


def get_latest_ip_responses(ip_responses: DataFrame) -> DataFrame:
    """Parse each IP's latest response, valid or not, into ``is_valid``, ``country_code`` and ``network``."""
    latest = ip_responses.groupBy("ip").agg(
        F.max_by("body", "fetched_at").alias("body"),
        F.max("fetched_at").alias("fetched_at"),
    )
    return _parse_ip_responses(latest)


def _get_country_names(iso_countries: DataFrame) -> DataFrame:
    return iso_countries.select(F.col("alpha2").alias("country_code"), "country")


def _with_country_names(responses: DataFrame, iso_countries: DataFrame) -> DataFrame:
    country = F.when(F.col("is_valid"), F.coalesce("country", F.lit(UNKNOWN_COUNTRY)))
    joined = lookup_join(responses, _get_country_names(iso_countries), "country_code")
    return joined.select("ip", "fetched_at", "country_code", country.alias("country"))


def get_ip_countries(ip_responses: DataFrame, iso_countries: DataFrame) -> DataFrame:
    """Return the country in each IP's latest response: 'Unknown' if no ISO code matches, null if parsing fails."""
    return _with_country_names(get_latest_ip_responses(ip_responses), iso_countries)


def get_hosting_countries(lookups: Lookups) -> DataFrame:
    """Return the ``address`` and ``hosting_country`` of each ``host`` whose latest lookup resolved to an address."""
    addresses = (
        get_latest_dns_lookups(lookups.dns_lookups)
        .select("host", "address")
        .filter(F.col("address").isNotNull())
    )
    countries = get_ip_countries(lookups.ip_replies, lookups.iso_countries)
    return lookup_join(
        addresses,
        countries.selectExpr("ip AS address", "country AS hosting_country"),
        "address",
    )


def with_countries(
    hosts: DataFrame,
    lookups: Lookups,
    host_col: str = "primary_link",
    single: bool = False,
) -> DataFrame:
    """Add ``country``, ``source`` and ``address`` to distinct hosts.

    A TLD match ('tld') takes precedence and yields one row per country, or only the alphabetically first with
    ``single``. Other hosts fall back to IP geolocation ('address') or remain unresolved ('none').
    """
    with_hosting = hosts.join(
        get_hosting_countries(lookups).withColumnRenamed("host", host_col),
        host_col,
        "left",
    )
    resolved = resolve_countries(with_hosting, lookups.tld_map, host_col, single)
    return resolved.select(*hosts.columns, "country", "source", "address")


def resolve_countries(
    hosts: DataFrame,
    tld_map: DataFrame,
    host_col: str = "primary_link",
    single: bool = False,
) -> DataFrame:
    """Like ``with_countries``, for hosts that already have ``address`` and ``hosting_country`` columns."""
    tld_countries = get_tld_countries(tld_map).withColumnRenamed(
        "country", "tld_country"
    )
    if single:
        tld_countries = tld_countries.groupBy("tld").agg(
            F.min("tld_country").alias("tld_country")
        )
    joined = lookup_join(
        hosts.withColumn("tld", extract_tld(host_col)), tld_countries, "tld"
    )
    has_tld_country = F.col("tld_country").isNotNull()
    return joined.select(
        *hosts.drop("address", "hosting_country").columns,
        F.coalesce("tld_country", "hosting_country").alias("country"),
        F.when(has_tld_country, "tld")
        .when(F.col("hosting_country").isNotNull(), "address")
        .otherwise("none")
        .alias("source"),
        F.when(~has_tld_country, F.col("address")).alias("address"),
    )


def _join_country_tlds(hosts: DataFrame, tld_map: DataFrame, how: str) -> DataFrame:
    country_tlds = get_tld_countries(tld_map).select("tld")
    return lookup_join(
        hosts.withColumn("tld", extract_tld("primary_link")), country_tlds, "tld", how
    )


def exclude_country_tlds(hosts: DataFrame, tld_map: DataFrame) -> DataFrame:
    """Keep the rows whose ``primary_link`` has no country TLD and can only be geolocated by IP address."""
    return _join_country_tlds(hosts, tld_map, "left_anti").drop("tld")


def summarize_tlds(host_counts: DataFrame, tld_map: DataFrame) -> DataFrame:
    """Count hosts and links per TLD, and add a sorted list of the TLD's countries."""
    totals = host_counts.groupBy(extract_tld("primary_link").alias("tld")).agg(
        F.count("*").alias("hosts"), F.sum("frequency").alias("url_count")
    )
    countries = (
        get_tld_countries(tld_map)
        .groupBy("tld")
        .agg(F.sort_array(F.collect_list("country")).alias("countries"))
    )
    return totals.join(countries, "tld", "left").withColumn(
        "countries", F.coalesce("countries", F.array())
    )


def compare_tld_and_hosting_countries(hosts: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute the distribution of distinct hosts across hosting countries for each country TLD."""
    hosting = get_hosting_countries(lookups).withColumnRenamed("host", "primary_link")
    with_hosting = _join_country_tlds(hosts, lookups.tld_map, "left_semi").join(
        hosting, "primary_link", "left"
    )
    counts = with_hosting.groupBy("tld", "hosting_country").agg(
        F.count("*").alias("hosts")
    )
    # Window partitions are small: a TLD has at most one row per ISO country.
    return counts.withColumn(
        "share", F.col("hosts") / F.sum("hosts").over(Window.partitionBy("tld"))
    )


def get_required_lookups(hosts: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the ``kind`` and ``target`` of the lookup needed to geolocate each host without a country TLD."""
    unmatched_hosts = exclude_country_tlds(
        hosts.filter(F.col("primary_link") != ""), lookups.tld_map
    )
    latest_dns = get_latest_dns_lookups(lookups.dns_lookups).selectExpr(
        "host AS primary_link", "outcome", "address"
    )
    needs_dns = F.col("outcome").isNull() | (F.col("outcome") == "TIMEOUT")
    required = unmatched_hosts.join(latest_dns, "primary_link", "left").select(
        F.when(needs_dns, "dns").otherwise("ip").alias("kind"),
        F.when(needs_dns, F.col("primary_link"))
        .otherwise(F.col("address"))
        .alias("target"),
        *hosts.columns,
    )
    return required.filter(F.col("target").isNotNull())


def get_pending_lookups(host_counts: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the lookups still needed to geolocate hosts: 'dns' for a hostname, 'ip' for an address."""
    # Aggregate before the join to get one row per address, however many hosts share it.
    targets = (
        get_required_lookups(host_counts, lookups)
        .groupBy("kind", "target")
        .agg(F.count("*").alias("hosts"), F.sum("frequency").alias("url_count"))
    )
    completed_ips = (
        get_latest_ip_responses(lookups.ip_replies).filter("is_valid").select("ip")
    )
    return targets.join(
        completed_ips,
        (F.col("kind") == "ip") & (F.col("target") == F.col("ip")),
        "left_anti",
    )


def _get_network_countries(lookups: Lookups) -> DataFrame:
    """Return the most frequent country (``winner``) per network (``prefix_length``, ``prefix``) in the IP responses."""
    responses = get_latest_ip_responses(lookups.ip_replies).filter(
        is_ipv4_cidr(F.col("network"))
    )
    prefix_length = F.substring_index("network", "/", -1).try_cast("int")
    prefix = network_prefix(
        ipv4_to_long(F.substring_index("network", "/", 1)), prefix_length
    )
    votes = lookup_join(
        responses, _get_country_names(lookups.iso_countries), "country_code", "inner"
    )
    votes = votes.groupBy(
        prefix_length.alias("prefix_length"), prefix.alias("prefix"), "country"
    ).count()
    top_country = F.min_by(
        F.struct("country", F.col("count").alias("votes")),
        F.struct(-F.col("count"), "country"),
    )
    return votes.groupBy("prefix_length", "prefix").agg(top_country.alias("winner"))


def geolocate_by_network(lookups: Lookups) -> DataFrame:
    """Geolocate each resolved IPv4 address by majority vote of the responses for its longest matching network prefix.

    Each address is masked to every prefix length in use (at most 33), which turns the range join into an equi-join.
    """
    networks = keep(_get_network_countries(lookups))
    prefix_lengths = networks.agg(F.collect_set("prefix_length")).first()[0]

    addresses = lookups.dns_lookups.select(
        F.explode("addresses").alias("address")
    ).distinct()
    addresses = addresses.filter(is_ipv4_address(F.col("address"))).withColumn(
        "number", ipv4_to_long("address")
    )
    candidates = addresses.withColumn(
        "prefix_length", F.explode_outer(F.lit(prefix_lengths).cast("array<int>"))
    )
    candidates = candidates.withColumn(
        "prefix", network_prefix(F.col("number"), F.col("prefix_length"))
    ).drop("number")
    matched_length = F.when(F.col("winner").isNotNull(), F.col("prefix_length"))
    best_match = F.max_by("winner", matched_length)
    return (
        lookup_join(candidates, networks, ["prefix_length", "prefix"])
        .groupBy("address")
        .agg(
            F.max(matched_length).alias("prefix_length"),
            best_match["country"].alias("country"),
            F.coalesce(best_match["votes"], F.lit(0)).alias("votes"),
        )
    )


def build_address_history(dns_lookups: DataFrame) -> DataFrame:
    """Build validity intervals (SCD Type 2) for each host's first address. Lookups without an address are ignored."""
    resolved = dns_lookups.filter(_first_address().isNotNull())
    hot_keys = detect_hot_keys(resolved, ["host"])
    # Add one sentinel row per host with a null timestamp and address, so the last interval needs no special handling.
    record = F.struct("resolved_at", _first_address().alias("address"))
    records = resolved.select("host", F.inline(F.array(record, F.lit(None)))).distinct()
    order_by = [F.asc_nulls_last("resolved_at")]
    numbered = add_running_aggregates(
        records,
        ["host"],
        order_by,
        hot_keys,
        place=running_row_number(),
        before=previous_non_null(F.col("address")),
    )
    changes = numbered.filter(~F.col("address").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    change = F.struct("resolved_at", "address", "place")
    intervals = add_running_aggregates(
        changes, ["host"], order_by, hot_keys, start=previous_non_null(change)
    )
    return intervals.filter(F.col("start").isNotNull()).select(
        "host",
        F.col("start.resolved_at").alias("valid_from"),
        F.col("resolved_at").alias("valid_to"),
        "start.address",
        (F.col("place") - F.col("start.place")).alias("lookups"),
    )


def get_countries_as_of_insert(urls: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each URL row's address and country from the latest DNS lookup and IP response as of its insert time."""
    rows = urls.select("id", "crawled_at", primary_link("url").alias("primary_link"))
    dns_log = lookups.dns_lookups.select(
        F.col("host").alias("primary_link"),
        "resolved_at",
        _first_address().alias("address"),
    )
    responses = _with_country_names(
        _parse_ip_responses(repartition_if_small(lookups.ip_replies)),
        lookups.iso_countries,
    )
    country_log = keep(responses.selectExpr("ip AS address", "fetched_at", "country"))
    rows = as_of_join(
        rows,
        dns_log,
        "primary_link",
        at="crawled_at",
        logged_at="resolved_at",
        value="address",
        stored=True,
    )
    rows = as_of_join(
        rows,
        country_log,
        "address",
        at="crawled_at",
        logged_at="fetched_at",
        value="country",
    )
    return rows.drop("crawled_at")
