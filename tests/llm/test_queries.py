"""Validate report queries on the sample corpus against reference SQL, the tokenizers library and held-out labels."""

import os
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from linkatlas.llm import queries, queries_sql
from linkatlas.llm.vocabulary import get_tokenizer_path
from tests.llm.support import sha256
from tests.support import to_multiset, read_table_rows

SQL_BY_QUERY = {
    queries.exact_dedup: queries_sql.EXACT_DUPLICATE_GROUPS_SQL,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.jaccard_join: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_sql(spark, sample_snapshot, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_snapshot}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SQL_BY_QUERY[query])
        result_df = query(spark, sample_snapshot)
        assert result_df.columns == expected.columns and to_multiset(
            result_df
        ) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "query, table, label, prediction, folds, fold",
    [
        (queries.quality_scores, "labels", "quality", "predicted", 5, 0),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 3, 1),
        (queries.language_id, "documents", "lang", "lang_pred", 4, 2),
    ],
)
def test_held_out_accuracy(spark, query, table, label, prediction, folds, fold):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows_by_id = {row.doc_id: row for row in query(spark, corpus_dir).collect()}
    assert len(rows_by_id) == len(read_table_rows(corpus_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, row in rows_by_id.items()
    )
    labelled_rows = [
        (rows_by_id[truth["doc_id"]], truth[label])
        for truth in read_table_rows(corpus_dir, table)
    ]
    assert (
        np.mean(
            [row[prediction] == truth for row, truth in labelled_rows if row.held_out]
        )
        >= 0.95
    )


def test_bpe_round_trip_matches_reference_tokenizer(spark, sample_snapshot):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_VOCABULARY))
    expected = []
    for row in read_table_rows(sample_snapshot, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert to_multiset(queries.bpe_round_trip(spark, sample_snapshot)) == to_multiset(
        expected
    )


def test_piece_checksums_cover_all_tokens(spark, sample_snapshot, library_ids):
    tokens_by_doc = {
        row["doc_id"]: [*library_ids(row["text"]), 0]
        for row in read_table_rows(sample_snapshot, "documents")
    }
    pieces = queries.mixture_packing(spark, sample_snapshot).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
