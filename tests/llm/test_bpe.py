import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkatlas.llm import bpe
from linkatlas.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from linkatlas.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.support import to_multiset

PARTS = [
    *" \n\t\r\x1c\u0085  　",
    *(
        "a",
        "aa",
        "é",
        "́",
        "the",
        "'s",
        "'LL",
        "'",
        "0",
        "12",
        "²",
        ".",
        "...",
        "!",
        "Σ",
        "İ",
        "ß",
        "汉",
        "🙂",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS) | st.text(max_size=3), max_size=20).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def pair(request):
    path = get_tokenizer_path(request.param)
    return bpe.BpeCodec(Vocabulary.from_file(path)), Tokenizer.from_file(path)


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_reference(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(tokenizer, text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS)
def test_encode_and_decode_match_reference_tokenizer(pair, texts):
    assert_matches_reference(*pair, texts)


def test_cache_eviction_does_not_change_results(pair, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 3000)
    for seed in range(6):
        assert_matches_reference(*pair, [random_text(seed, 100, vocabulary=300)])


def test_edge_case_rows_match_reference_on_spark(spark, pair):
    codec, tokenizer = pair
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 50_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    expected = to_multiset(
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    )
    assert (
        to_multiset(bpe.round_trip_documents(docs, codec.vocabulary).drop("document"))
        == expected
    )
    encoded = docs.select("doc_id", bpe.encode("text", codec.vocabulary).alias("ids"))
    assert (
        to_multiset(encoded.withColumn("text", bpe.decode("ids", codec.vocabulary)))
        == expected
    )


def test_decode_handles_nulls_unknown_ids_and_truncated_utf8(
    spark, vocabulary, library_ids
):
    rows = [
        (None,),
        ([],),
        ([None, 10**6, -5, *library_ids("hi")],),
        (library_ids("🙂")[:1],),
    ]
    decoded = make_documents_df(spark, rows, "ids array<int>").select(
        bpe.decode("ids", vocabulary)
    )
    assert [row[0] for row in decoded.collect()] == ["", "", "hi", "�"]


def test_round_trip_handles_empty_input(spark, vocabulary):
    assert (
        bpe.round_trip_documents(make_documents_df(spark, []), vocabulary).collect()
        == []
    )


def test_rejects_vocabulary_with_add_prefix_space(tmp_path):
    spec = json.loads(Path(get_tokenizer_path(BYTE_VOCABULARY)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="added space"):
        Vocabulary.from_file(str(tmp_path / "spaced.json"))
