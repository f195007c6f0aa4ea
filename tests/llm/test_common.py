from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, lit, repeat, sqrt
from tokenizers import Tokenizer, pre_tokenizers

from millrace.llm import corpus
from millrace.llm.common.components import label_components
from millrace.llm.common.frames import balanced_sample, with_global_position
from millrace.llm.common.tiles import tiled
from millrace.llm.common.tokenizer import TextEncoder
from millrace.llm.common.workers import BATCH_BYTES, map_batches, map_groups
from millrace.plans.lineage import Workspace
from tests.llm.support import EDGE_CASE_TEXTS, create_df, compute_component_labels
from tests.support.frames import to_multiset

FRAGMENTS = [
    *"  \n\t\r\u00a0\u2003\u0085\x1c'.1aBé\u0301Σ語",
    "'s",
    "word",
    "<|endoftext|>",
    "<",
]


@pytest.fixture(scope="module", params=["bytes", "words", "bytes with a prefix"])
def tokenizers(request):
    vocabulary_name = (
        corpus.WORD_VOCABULARY if request.param == "words" else corpus.BYTE_VOCABULARY
    )
    reference_tokenizer = Tokenizer.from_file(corpus.vocabulary_uri(vocabulary_name))
    if request.param == "bytes with a prefix":
        reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=True
        )
    return reference_tokenizer, TextEncoder(reference_tokenizer.to_str(), end_id=7)


def assert_encoding_matches_library(tokenizers, texts):
    reference_tokenizer, encoder = tokenizers
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizers, texts):
    assert_encoding_matches_library(tokenizers, texts)


def test_edge_case_encoding_matches_reference_tokenizer(tokenizers):
    assert_encoding_matches_library(tokenizers, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("edges_per_group", [10_000, 40])
def test_labels_connected_components_of_chain_star_and_random_edges(
    spark, edges_per_group
):
    rng = Random(2)
    edges = [*pairwise(range(100)), *[(100, leaf) for leaf in range(101, 200)]]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(90)]
    with Workspace(spark) as workspace:
        edges_df = create_df(
            spark, edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )
        labels = dict(label_components(edges_df, workspace, edges_per_group).collect())
    expected = compute_component_labels(400, edges)
    assert labels.keys() == {node for edge in edges for node in edge}
    assert all(expected[node] == expected[label] for node, label in labels.items())
    assert len(set(labels.values())) == len({expected[node] for node in labels})


def test_bounded_tiles_cover_each_pair_with_an_unsettled_member_exactly_once(spark):
    members_df = spark.range(200).selectExpr(
        "id AS node", "id >= 30 AS settled", "170 AS n_settled", "30 AS n_open"
    )
    tiles = defaultdict(list)
    for member in tiled(members_df, block_rows=10).collect():
        tiles[member.low_block, member.high_block].append(member)
    pair_counts = Counter(
        (min(a.node, b.node), max(a.node, b.node))
        for (low_block, high_block), tile in tiles.items()
        for a, b in combinations(tile, 2)
        if low_block == high_block or a.block != b.block
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(200), 2) if a < 30
    )
    assert max(map(len, tiles.values())) < 40


def test_map_groups_does_not_split_groups_across_batches(strained):
    def compute_group_sizes(batch, offsets):
        yield pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "size": offsets[1:] - offsets[:-1]}
        )

    strained.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = strained.range(400).select(floor(sqrt("id")).alias("key"))
    assert to_multiset(
        map_groups(df, ["key"], compute_group_sizes, "key long, size long")
    ) == to_multiset(df.groupBy("key").count())


def test_map_batches_limits_batch_bytes_for_long_texts(strained):
    def compute_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = strained.range(200, numPartitions=1).select(repeat(lit("x"), 100_000))
    assert (
        map_batches(texts_df, compute_batch_sizes, "bytes long")
        .agg(F.max("bytes"))
        .first()[0]
        < BATCH_BYTES + 200_000
    )


def test_global_positions_are_contiguous_across_range_partitions(strained):
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    with Workspace(strained) as workspace:
        indexed_df, total_rows = with_global_position(
            strained.range(500), [desc("id")], workspace
        )
        assert total_rows == 500 and to_multiset(indexed_df) == to_multiset(
            (row_id, 499 - row_id) for row_id in range(500)
        )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 20 THEN 'rare' WHEN id > 99 THEN 'common' END AS label"
    )
    sample_df = balanced_sample(df, "label", "id", max_rows=200)
    assert to_multiset(sample_df.select("label")) == {("rare",): 20, ("common",): 100}
    assert to_multiset(sample_df) == to_multiset(
        balanced_sample(df.repartition(3), "label", "id", max_rows=200)
    )
