from itertools import accumulate, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from millrace.llm import corpus
from millrace.llm.token_store import (
    Layout,
    read_token_range,
    read_token_store,
    write_token_store,
)
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import sessions
from tests.support.frames import (
    to_multiset,
    list_parquet_files,
    get_query_plan,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return corpus.vocabulary_uri(corpus.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def store(spark, vocabulary, tmp_path_factory):
    session = sessions.create_stress_session(spark)
    uri = str(tmp_path_factory.mktemp("store"))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    write_token_store(
        with_conflicting_columns(create_df(session, make_edge_case_documents())),
        uri,
        vocabulary,
    )
    return uri


def test_round_trip_matches_tokenizer_with_contiguous_offsets(spark, store, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = read_token_store(spark, store).orderBy("start").collect()
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text in make_edge_case_documents()
    ]
    assert to_multiset((row.doc_id, *row.ids) for row in rows) == to_multiset(expected)
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.ids) for row in rows)
    )
    assert rows[0].doc_id is None and all(
        a.doc_id <= b.doc_id for a, b in pairwise(rows[1:])
    )

    files = list_parquet_files(f"{store}/tokens")
    assert len(files) == 4 and [row[-1] for row in read_parquet_rows(files)] == [
        row.ids for row in rows
    ]


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (5, 5), (40, 3000), (2000, 10**9), (10**9, 10**10)]
)
def test_read_token_range_returns_requested_slice(spark, store, start, stop):
    all_tokens = [
        token
        for row in read_parquet_rows(list_parquet_files(f"{store}/tokens"))
        for token in row[-1]
    ]
    rows = read_token_range(spark, store, start, stop).orderBy("start").collect()
    assert [token for row in rows for token in row.ids] == all_tokens[start:stop]
    assert all(
        row.ids == all_tokens[row.start : row.start + row.n_tokens] for row in rows
    )


def test_predicate_pushdown_and_column_pruning(spark, store):
    plan = get_query_plan(
        read_token_store(spark, store).filter("doc_id = 7").select("start", "n_tokens"),
        "formatted",
    )
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan
    assert "GreaterThan(shard_end" in get_query_plan(
        read_token_range(spark, store, 40, 50), "formatted"
    )


@pytest.mark.parametrize(
    ("choice", "encoding"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_sets_encodings_row_groups_and_page_indexes(
    spark, vocabulary, at, choice, encoding
):
    docs = create_df(
        spark, [(doc_id, prose(Random(doc_id), 200)) for doc_id in range(400)]
    )
    write_token_store(
        docs,
        at("store"),
        vocabulary,
        layout=Layout(choice, row_group_bytes=20_000, page_rows=8),
    )
    footer = pq.read_metadata(list_parquet_files(at("store/tokens"))[0])
    doc_id_column = footer.row_group(0).column(0)
    ids_column = footer.row_group(0).column(4)
    assert footer.num_row_groups > 2 and ids_column.total_compressed_size < 25_000
    assert (
        encoding in ids_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, vocabulary, at
):
    write_token_store(create_df(spark, []), at("store"), vocabulary)
    assert read_token_store(spark, at("store")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(create_df(spark, [(1, "text")]), at("store"), vocabulary)
