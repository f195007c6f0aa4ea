from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from millrace.llm import corpus
from millrace.llm.common.chunk_table import ChunkCache
from millrace.llm.sentence_pieces import (
    WORD_CACHE_BYTES,
    CachedSentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset, get_query_plan


@pytest.fixture(scope="module")
def model_uri():
    return corpus.vocabulary_uri(corpus.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_uri):
    return SentencePieceProcessor(model_file=model_uri)


@pytest.fixture(scope="module")
def model(model_uri):
    return CachedSentencePieceModel(Path(model_uri).read_bytes())


@pytest.mark.parametrize("table_bytes", [WORD_CACHE_BYTES, 4_000, 0])
def test_round_trip_matches_sentencepiece_for_any_broadcast_cache_size(
    spark, model_uri, library, table_bytes
):
    docs = with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    encoded = encode_pieces(docs, model_uri, decoded=True, table_bytes=table_bytes)
    expected = [
        (doc_id, library.decode(ids := library.encode(text or "")) or "", *ids)
        for doc_id, text in make_edge_case_documents()
    ]
    assert to_multiset(
        (row.doc_id, row.decoded, *row.ids) for row in encoded.collect()
    ) == to_multiset(expected)
    assert encoded.columns == docs.columns and "Exchange" not in get_query_plan(encoded)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"  ▁\n\r{}.aé語😀", "the", " " * 17]), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_splitting_on_repeated_spaces_and_markers_preserves_token_ids(
    model, library, texts
):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_each_distinct_word_is_segmented_once(model):
    segmented = []
    cache = ChunkCache(
        lambda words: segmented.extend(words.to_pylist()) or model.segment(words)
    )
    for texts in ["to be or not to be", "not  to"], ["be quick"]:
        cache.encode(model.marked_words(pa.array(texts)))
    assert segmented == ["▁to", "▁be", "▁or", "▁not", "▁▁to", "▁quick"]


def test_cache_eviction_preserves_token_ids(model, library):
    cache = ChunkCache(model.segment, spare_bytes=60)
    for text in "one two three four five six", "six five", "five one":
        assert cache.encode(model.marked_words(pa.array([text]))).to_pylist() == [
            library.encode(text)
        ]


def test_decodes_stored_token_ids(spark, model_uri, library):
    rows = [
        (library.encode("Grüße 😀"),),
        ([],),
        (None,),
        ([None, *library.encode("a")],),
    ]
    decoded = decode_pieces(
        create_df(spark, rows, pa.schema({"ids": pa.list_(pa.int32())})), model_uri
    )
    assert [row.decoded for row in decoded.collect()] == ["Grüße 😀", "", "", "a"]


def test_empty_input(spark, model_uri):
    assert encode_pieces(create_df(spark, []), model_uri).collect() == []
