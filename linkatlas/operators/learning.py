"""Predict a host's category, and whether it serves ads, from the tokens in its hostname and URLs."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.functions.text import text_after
from linkatlas.functions.urls import primary_link, site
from linkatlas.operators import naive_bayes
from linkatlas.operators.ads import get_blocklisted_sites
from linkatlas.operators.categories import get_host_categories
from linkatlas.operators.naive_bayes import PRIOR
from linkatlas.operators.ordered import add_global_running_aggregates, total
from linkatlas.sizing import repartition_if_small
from linkatlas.sources.scratch import keep, keeps_only_result

STEM_LENGTHS = (2, 3, 4, 5)

_LETTERS_PATTERN = rf"[{string.ascii_lowercase}\x{{80}}-\x{{10FFFF}}]+"


def is_held_out(host: Column | str) -> Column:
    """Return whether the host is in the deterministic, hash-based test split (3/16 of hosts)."""
    return F.md5(host) < "3"


def _tokenize_hostname(host_col: str) -> Column:
    """Tokenize a hostname. Hostnames often concatenate words, so token prefixes are included as features too."""

    def with_stems(token: Column) -> Column:
        stems = (
            F.concat(F.lit("stem:"), F.substring(token, 1, length))
            for length in STEM_LENGTHS
        )
        return F.array(F.concat(F.lit("name:"), token), *stems)

    return F.array_distinct(
        F.flatten(
            F.transform(
                F.regexp_extract_all(F.lower(host_col), F.lit(_LETTERS_PATTERN), 0),
                with_stems,
            )
        )
    )


def extract_host_words(urls: DataFrame) -> DataFrame:
    """Extract and materialize the distinct (``host``, ``word``) pairs from rows of ``host`` and ``url``.

    Tokens come from the hostname and from the part of each URL after the host.
    """
    after_host = F.coalesce(text_after(text_after("url", "://"), "/"), F.lit(""))
    url_tokens = F.array_append(
        F.regexp_extract_all(F.lower(after_host), F.lit(_LETTERS_PATTERN), 0), PRIOR
    )
    host_tokens = urls.select("host", F.explode(url_tokens).alias("word")).distinct()
    # Each host has exactly one PRIOR row, so tokenizing the hostname there does it once per host.
    tokens = F.when(
        F.col("word") == PRIOR, F.array_append(_tokenize_hostname("host"), PRIOR)
    ).otherwise(F.array("word"))
    return keep(host_tokens.select("host", F.explode(tokens).alias("word"))).filter(
        F.col("host").isNotNull()
    )


@keeps_only_result
def predict_categories(urls: DataFrame, directory: DataFrame) -> DataFrame:
    """Predict a category for held-out directory hosts ('test') and unlabelled linked hosts ('new')."""
    labelled_hosts = keep(get_host_categories(directory).toDF("host", "label"))
    all_urls = repartition_if_small(
        urls.select("url").unionByName(directory.select("url"))
    )
    features = extract_host_words(all_urls.withColumn("host", primary_link("url")))
    model = naive_bayes.fit(features, labelled_hosts.filter(~is_held_out("host")))

    linked_hosts = (
        urls.select(primary_link("url").alias("host"))
        .distinct()
        .filter(F.col("host") != "")
    )
    hosts_to_predict = linked_hosts.join(labelled_hosts, "host", "full").filter(
        F.col("label").isNull() | is_held_out("host")
    )
    return hosts_to_predict.join(
        naive_bayes.predict(features, model), "host", "left"
    ).select(
        F.col("host").alias("primary_link"),
        F.when(F.col("label").isNull(), "new").otherwise("test").alias("subset"),
        F.col("label").alias("category"),
        "predicted",
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
    )


@keeps_only_result
def score_ad_sites(urls: DataFrame, ad_lines: DataFrame) -> DataFrame:
    """Score every linked site from 0 to 1 by its similarity to the blocklisted ad sites in the training set."""
    features = extract_host_words(
        repartition_if_small(urls.select("url")).withColumn("host", site("url"))
    )
    blocklist = get_blocklisted_sites(ad_lines, "host").withColumn("label", F.lit(True))
    labelled_sites = keep(
        features.filter(F.col("word") == PRIOR)
        .select("host")
        .join(blocklist, "host", "left")
        .fillna(False, "label")
    )
    model = naive_bayes.fit(features, labelled_sites.filter(~is_held_out("host")))

    sign = F.when(F.col("label"), 1).otherwise(-1)
    prior_log_odds = model.labels.agg(F.sum(sign * F.log("prior"))).first()[0] or 0.0
    log_likelihood_ratios = (
        naive_bayes.compute_evidence(features, model)
        .groupBy("host")
        .agg(F.sum(sign * F.col("evidence")).alias("evidence"))
    )
    # Naive Bayes is overconfident. Use atan because the logistic function would saturate at 0 and 1, creating ties.
    score = 0.5 + F.atan(prior_log_odds + F.coalesce("evidence", F.lit(0.0))) / F.pi()
    return labelled_sites.join(log_likelihood_ratios, "host", "left").select(
        F.col("host").alias("site"),
        F.when(is_held_out("host"), "test").otherwise("train").alias("subset"),
        F.col("label").alias("listed"),
        score.alias("score"),
    )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the category prediction accuracy on the test set, or None if it is empty."""
    is_correct = F.col("predicted").eqNullSafe(F.col("category"))
    return (
        predictions.filter(F.col("subset") == "test")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
    )


def compute_roc_auc(scores: DataFrame) -> float | None:
    """Return the ROC AUC on the test set, or None if either class is missing.

    Blocklisted sites are the positive class, and tied pairs count as half.
    """
    score_counts = (
        scores.filter(F.col("subset") == "test")
        .groupBy("score")
        .agg(
            F.count_if("listed").cast("double").alias("listed"),
            F.count_if(~F.col("listed")).alias("unlisted"),
        )
    )
    score_counts = add_global_running_aggregates(
        score_counts, ["score"], unlisted_so_far=total(F.col("unlisted"))
    )
    mann_whitney_u = F.sum(
        F.col("listed") * (F.col("unlisted_so_far") - F.col("unlisted") / 2)
    )
    return score_counts.agg(
        F.try_divide(mann_whitney_u, F.sum("listed") * F.sum("unlisted"))
    ).first()[0]
