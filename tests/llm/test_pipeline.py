import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.support import create_arrow_table, to_multiset

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text(1000, 60)
CLEAN = {doc_id: random_text(doc_id, 100, vocabulary=400) for doc_id in range(150)}
# "grobnik" is a synthetic insult used as test data.
TOXIC = {
    doc_id: f"{random_text(doc_id, 100, vocabulary=400)} grobnik"
    for doc_id in range(200, 240)
}
INJECTED_DOCS = {
    300: CLEAN[1].replace(" ", "\n"),
    301: apply_random_edits(CLEAN[2], 1, 2),
    302: f"{random_text(302, 90)} {PASSAGE}",
    303: f"{PASSAGE}\n{random_text(303, 90)}",
    304: " ".join(CLEAN[3].split()[:30]),
}


def row(doc_id, text):
    return doc_id, text, "xx", "web" if doc_id % 3 else "books", len(text)


ROWS = [row(*document) for document in (CLEAN | TOXIC | INJECTED_DOCS).items()]
EXPECTED_DOCS = CLEAN | {302: INJECTED_DOCS[302], 303: random_text(303, 90)}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC][::2]]
    pq.write_table(create_arrow_table(ROWS, SCHEMA), corpus_dir / "documents.parquet")
    pq.write_table(
        create_arrow_table([*labels, (None, 1), (1, None)], "doc_id long, toxic int"),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_the_expected_documents(spark, corpus):
    docs_df, removed_ids = make_documents_df(spark, ROWS, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, corpus)
        assert filtered_df.dtypes == docs_df.dtypes
        rows = filtered_df.collect()
        removed_ids.append(
            {old.doc_id for old in docs_df.collect()} - {new.doc_id for new in rows}
        )
        docs_df = make_documents_df(spark, rows, SCHEMA)
    assert removed_ids == [set(TOXIC), {300}, {301}, {304}]
    assert to_multiset(docs_df) == to_multiset(
        row(*document) for document in EXPECTED_DOCS.items()
    )


def test_pipeline_packs_retained_documents(spark, corpus, library_ids):
    token_counts_df = corpus_pipeline.run(spark, corpus).groupBy("doc_id").sum("length")
    assert dict(token_counts_df.collect()) == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in EXPECTED_DOCS.items()
    }


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("toxicity", 19),
        ("exact_dedup", 8),
        ("jaccard_join", 13),
        ("substring_dedup", 18),
        ("packing", None),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, rows_left):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        *[
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ]
        * 2,
        (None,) * 5,
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows, SCHEMA))
    result_df = stage(spark, docs_df, corpus)
    if rows_left:
        assert result_df.dtypes == docs_df.dtypes
        assert [result_row.score for result_row in result_df.collect()] == [
            "own score"
        ] * rows_left
    else:
        assert result_df.filter("start = 0").count() == len(rows)
    empty_df = stage(spark, docs_df.limit(0), corpus)
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
