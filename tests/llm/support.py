"""Helpers for building small synthetic test corpora."""

import hashlib
import random
import re

from tests.support import create_dataframe

DOCUMENTS = "doc_id long, text string"
# Column names that the operators use internally.
CLASHING_NAMES = (
    "key",
    "document",
    "score",
    "kept",
    "label",
    "ids",
    "start",
    "region",
    "found",
    "text_sha256",
)


def random_text(seed, num_words, vocabulary=50_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(3)}"
    return " ".join(words)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_documents_df(spark, rows, schema=DOCUMENTS):
    return create_dataframe(spark, list(rows), schema)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *(f"'own {name}' AS {name}" for name in CLASHING_NAMES))


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS\n",
    "no break here \x1c \x00 \u0085",
    "Ünïcödé İstanbul ΟΔΟΣ 汉字没有空格 🙂🙂",
    "x" * 100_000,
    "again " * 3000,
]
