"""Reports that apply each operator to a corpus folder, which holds 'documents.parquet' and 'labels.parquet'.

Texts and ids are reported as digests, so that a report stays small and two runs are easy to compare. The classifiers
hold out one fold of the documents, chosen by a checksum of the id, to be judged on.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkatlas.llm.bpe import round_trip_documents
from linkatlas.llm.copies import mark_exact_duplicates
from linkatlas.llm.documents import collapse_whitespace
from linkatlas.llm.jaccard import group_near_copies
from linkatlas.llm.language import fit_language_classifier, identify_languages
from linkatlas.llm.packing import pack_documents
from linkatlas.llm.quality import fit_quality_classifier, score_quality
from linkatlas.llm.substrings import remove_repeated_spans
from linkatlas.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_classifier,
    score_toxicity,
)
from linkatlas.llm.vocabulary import Vocabulary, get_tokenizer_path
from linkatlas.sizing import repartition_if_small

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def read_corpus(
    spark: SparkSession, corpus: str, table: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether each row belongs to the given fold. Rows with a null id belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _to_predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity classifier on the positives in ``labels.toxic``. Other labels only help estimate the prior."""
    is_toxic = F.col("toxic") == 1
    n_toxic, n_labeled = labels.agg(F.count_if(is_toxic), F.count("toxic")).first()
    return fit_toxicity_classifier(
        docs, labels.filter(is_toxic), prior=(n_toxic + 1) / (n_labeled + 2)
    )


def piece_report(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC32 checksum of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def substring_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove repeated 20-word spans and report each document's total and removed word counts and remaining-text hash."""
    text_hash = F.sha2(F.trim(collapse_whitespace("text")), 256).alias("kept_sha256")
    return remove_repeated_spans(read_corpus(spark, corpus)).select(
        "doc_id", "n_words", "n_removed", text_hash
    )


def jaccard_join(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's 5-word shingle count and the minimum id in its connected component (Jaccard >= 0.75)."""
    return group_near_copies(read_corpus(spark, corpus)).select(
        "doc_id", "n_shingles", "component_id"
    )


def mixture_packing(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the pieces of packed 1024-token sequences, each matching the source distribution of the corpus."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    return piece_report(
        pack_documents(repartition_if_small(read_corpus(spark, corpus)), vocabulary)
    ).drop("ids")


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the probability that each document is good, training on the labels of four of five folds."""
    docs = read_corpus(spark, corpus)
    held_out = _is_in_fold(5, 0)
    labels = (
        read_corpus(spark, corpus, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return _to_predictions(
        score_quality(repartition_if_small(docs), fit_quality_classifier(docs, labels)),
        held_out,
        QUALITY_THRESHOLD,
    )


def exact_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """For each document, report the first document with the same whitespace-normalized text and the group size."""
    return mark_exact_duplicates(read_corpus(spark, corpus)).drop("document")


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's toxicity score, training on the positive and unlabeled texts of two of three folds."""
    docs = read_corpus(spark, corpus)
    held_out = _is_in_fold(3, 1)
    model = toxicity_model(
        docs.filter(~held_out), read_corpus(spark, corpus, "labels").filter(~held_out)
    )
    return _to_predictions(
        score_toxicity(repartition_if_small(docs), model), held_out, TOXICITY_THRESHOLD
    )


def language_id(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's most likely language, training on the ``lang`` column of three of four folds."""
    docs = read_corpus(spark, corpus)
    held_out = _is_in_fold(4, 2)
    network = fit_language_classifier(
        docs, docs.filter(~held_out).selectExpr("doc_id", "lang AS label")
    )
    predictions = identify_languages(repartition_if_small(docs), network)
    return predictions.select(
        "doc_id", held_out, F.col("language").alias("lang_pred"), "score"
    )


def bpe_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's token count with the word vocabulary, and hashes of its token ids and decoded text."""
    round_tripped = round_trip_documents(
        repartition_if_small(read_corpus(spark, corpus)),
        Vocabulary.from_file(get_tokenizer_path(WORD_VOCABULARY)),
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
