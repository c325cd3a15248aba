"""Naive Bayes classifier over (``host``, ``word``) rows.

The model is a sparse table of weights for informative word-label pairs, and scoring is a join. The vocabulary, the
labels and a single host's words never need to fit in memory. Weights are fixed-point integers, so their sums and the
resulting scores are independent of partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkatlas.operators.joins import lookup_join
from linkatlas.sources.scratch import keep

# Sentinel word required for every host, so that the most frequent label is always a candidate.
PRIOR = ""
# Additive smoothing: the pseudocount of hosts added to each word, distributed according to the label priors.
SMOOTHING = 2.0
# Feature selection thresholds. A word-label pair needs enough hosts with the word, a large enough effect in either
# direction (lift), and statistical significance (surprise, a log-likelihood ratio).
MIN_HOSTS_PER_WORD = 2
MIN_LIFT = 1.5
MIN_SURPRISE = 4.0

_WEIGHT_UNIT = 1_000_000
_EPSILON = 1e-18


@dataclass(frozen=True)
class Model:
    """Materialized model tables: a ``prior`` per ``label``, and a ``weight`` per informative ``word`` and ``label``.

    Missing word-label pairs have an implicit weight of 0.
    """

    labels: DataFrame
    words: DataFrame


def _is_informative(pair_count: Column, host_count: Column, prior: Column) -> Column:
    lift = pair_count / (host_count * prior)
    surprise = (
        F.when(pair_count > 0, pair_count * F.log(lift)).otherwise(0)
        - pair_count
        + host_count * prior
    )
    return ~lift.between(1 / MIN_LIFT, MIN_LIFT) & (surprise >= MIN_SURPRISE)


def _expected_pairs(word_counts: DataFrame, priors: DataFrame) -> DataFrame:
    """Pair each word with the labels frequent enough for a zero count to be significant, joining on log2 buckets."""
    word_buckets = word_counts.withColumn(
        "octave", F.explode(F.sequence(F.lit(0), F.floor(F.log2("hosts"))))
    )
    label_buckets = priors.withColumn(
        "octave", F.floor(F.log2(MIN_SURPRISE / F.col("prior")))
    )
    return lookup_join(
        word_buckets, label_buckets, "octave", "inner", stored=True
    ).select("word", "label")


def fit(words: DataFrame, host_labels: DataFrame) -> Model:
    """Train on all labels from ``words`` and distinct (``host``, ``label``) rows. Both inputs must be materialized."""
    priors = keep(
        host_labels.groupBy("label").agg(
            (F.count("*") / max(host_labels.count(), 1)).alias("prior")
        )
    )
    pair_counts = keep(
        lookup_join(words, host_labels, "host", "inner", stored=True)
        .groupBy("word", "label")
        .count()
    )
    word_counts = keep(
        pair_counts.groupBy("word")
        .agg(F.sum("count").alias("hosts"))
        .filter(F.col("hosts") >= MIN_HOSTS_PER_WORD)
    )

    pairs = pair_counts.join(
        _expected_pairs(word_counts, priors), ["word", "label"], "full"
    ).fillna(0, "count")
    pairs = lookup_join(
        lookup_join(pairs, word_counts, "word", "inner"), priors, "label", "inner"
    )
    pair_count, host_count, prior = map(F.col, ("count", "hosts", "prior"))
    weight = F.floor(
        F.log((pair_count / prior + SMOOTHING) / (host_count + SMOOTHING))
        * _WEIGHT_UNIT
    )
    weights = pairs.filter(_is_informative(pair_count, host_count, prior)).select(
        "word", "label", weight.alias("weight")
    )
    most_frequent_label = (
        priors.orderBy(F.desc("prior"), "label")
        .limit(1)
        .select(F.lit(PRIOR), "label", F.lit(0))
    )
    return Model(priors, keep(weights.union(most_frequent_label)))


def compute_evidence(words: DataFrame, model: Model) -> DataFrame:
    """Return the ``prior`` and ``evidence`` for each ``host`` and candidate ``label``.

    Evidence is the log of the factor applied to the prior. It is implicitly 0 for non-candidate labels.
    """
    weighted = lookup_join(words, model.words, "word", "inner", stored=True)
    evidence = weighted.groupBy("host", "label").agg(
        (F.sum("weight") / _WEIGHT_UNIT).alias("evidence")
    )
    return lookup_join(evidence, model.labels, "label", "inner")


def predict(words: DataFrame, model: Model) -> DataFrame:
    """Return the most likely candidate label for each ``host`` as ``predicted``, with its ``confidence``."""
    scored = compute_evidence(words, model).withColumn(
        "score", F.log("prior") + F.col("evidence")
    )
    scored = scored.withColumn("best", F.max("score").over(Window.partitionBy("host")))

    def exact_sum(probability: Column) -> Column:
        return F.sum(probability.cast("decimal(28,18)")).cast("double")

    non_candidate_prior = F.greatest(1 - exact_sum(F.col("prior")), F.lit(_EPSILON))
    normalizer = exact_sum(F.exp(F.col("score") - F.col("best"))) + F.exp(
        F.log(non_candidate_prior) - F.max("best")
    )
    predicted = F.min(F.when(F.col("score") == F.col("best"), F.col("label")))
    return scored.groupBy("host").agg(
        predicted.alias("predicted"), (1 / normalizer).alias("confidence")
    )
