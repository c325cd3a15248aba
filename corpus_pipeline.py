"""Pipeline from raw documents to packed training sequences, built on the ``linkatlas.llm`` operators.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except the last preserve
their input columns, regardless of name. Null text is treated as empty and remains null. Every row is a document, even
if its id is null or duplicated, and ties keep exactly one row. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkatlas.llm.copies import mark_exact_duplicates
from linkatlas.llm.documents import materialize_to_scratch
from linkatlas.llm.jaccard import group_near_copies
from linkatlas.llm.packing import pack_documents
from linkatlas.llm.queries import (
    BYTE_VOCABULARY,
    TOXICITY_THRESHOLD,
    piece_report,
    read_corpus,
    toxicity_model,
)
from linkatlas.llm.substrings import remove_repeated_spans
from linkatlas.llm.toxicity import score_toxicity
from linkatlas.llm.vocabulary import Vocabulary, get_tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at least 0.7 on a toxicity model trained on the labeled corpus. Empty texts are kept."""
    model = toxicity_model(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(docs, model)
        .filter(F.col("score") < TOXICITY_THRESHOLD)
        .select("document.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document. Null and empty texts form one group."""
    return mark_exact_duplicates(docs).filter("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (word 5-gram Jaccard similarity, threshold 0.75).

    Documents with no words are always kept.
    """
    return group_near_copies(docs).filter("kept").select("document.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans and update ``n_chars``. Drop documents that lose all their words."""
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", F.length("text"))
    row = F.when(F.col("n_removed") == 0, F.col("document")).when(
        F.col("n_removed") < F.col("n_words"), updated_doc
    )
    return remove_repeated_spans(docs).select(F.inline(F.array_compact(F.array(row))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into 1024-token sequences that preserve the source mixture."""
    return piece_report(
        pack_documents(docs, Vocabulary.from_file(get_tokenizer_path(BYTE_VOCABULARY)))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to the shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs
