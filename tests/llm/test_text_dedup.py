import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import text_dedup
from millrace.llm.common.tiles import tiled
from millrace.llm.shingles import Similarity
from millrace.llm.text_dedup import drop_near_duplicates, find_near_duplicate_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    compute_component_labels,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 175 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    labels = compute_component_labels(len(texts), edges)
    return [
        (doc_id, len(shingle_set), labels[doc_id], doc_id == labels[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def make_random_words(rng, count):
    return [f"w{rng.getrandbits(40)}" for _ in range(count)]


def replace_random_words(rng, words, num_edits):
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        make_random_words(rng, 1)[0] if position in edit_positions else word
        for position, word in enumerate(words)
    )


def make_near_duplicate_texts():
    """Generate exact and near duplicates, borderline matches, a transitive chain, and short texts sharing a passage."""
    rng = Random(5)
    similar_words, borderline_words, chain_words, passage, long_doc = (
        make_random_words(rng, count) for count in (200, 100, 400, 50, 30_000)
    )
    texts = (
        EDGE_CASE_TEXTS * 2
        + [" ".join(similar_words)] * 60
        + [replace_random_words(rng, similar_words, 1) for _ in range(80)]
    )
    texts += [
        replace_random_words(rng, borderline_words, rng.randint(2, 3))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(passage + make_random_words(rng, rng.randint(6, 25)))
        for _ in range(120)
    ]
    texts += [
        " ".join(long_doc),
        replace_random_words(rng, long_doc, 100),
        " ".join(long_doc[:15_000] + make_random_words(rng, 15_000)),
    ]
    texts += [
        "Four\tWORDS are\n few",
        "four words are few",
        "four words are",
        "FOUR WÖRDS",
        "four wörds",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("setting", ["plain", "strained"])
def test_duplicate_clusters_match_brute_force(spark, strained, setting):
    session, block_rows = (spark, 256) if setting == "plain" else (strained, 1)
    texts = make_near_duplicate_texts()
    docs = with_conflicting_columns(create_df(session, enumerate(texts)))
    assert to_multiset(
        find_near_duplicate_texts(docs, block_rows=block_rows)
    ) == to_multiset(brute_force(texts))


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng, max_open_counts = Random(19), []
    passage = make_random_words(rng, 64)
    texts = [
        " ".join(passage + make_random_words(rng, suffix_length))
        for suffix_length in [*range(21, 61)] * 20 + [*range(20, -1, -1)] * 10
    ]

    def tiled_spy(members, block_rows):
        max_open_counts.append(members.groupBy().max("n_open").first()[0] or 0)
        return tiled(members, block_rows)

    monkeypatch.setattr(text_dedup, "tiled", tiled_spy)
    actual = find_near_duplicate_texts(
        create_df(spark, enumerate(texts)), block_rows=1
    ).select("doc_id", "component_id")
    assert to_multiset(actual) == to_multiset(
        (doc_id, min(doc_id, 800)) for doc_id in range(len(texts))
    )
    assert max(max_open_counts) <= 16


def test_similarity_threshold_is_inclusive():
    similarity = Similarity()
    words = make_random_words(Random(6), 104)
    original, at_threshold, below_threshold = similarity.sets(
        pa.array([" ".join(words[:count]) for count in (104, 79, 78)])
    )
    assert similarity.links(original, at_threshold) and not similarity.links(
        original, below_threshold
    )


def test_pairs_at_threshold_share_an_lsh_bucket():
    similarity, rng = Similarity(), Random(7)
    texts = [
        " ".join(words[:count])
        for words in (make_random_words(rng, 44) for _ in range(3000))
        for count in (44, 34)
    ]
    half_keys = np.array(
        similarity.sketches(pa.array(texts)).field("halves").to_pylist()
    ).reshape(3000, 2, 2, -1)
    collision_rate = (half_keys[:, 0] == half_keys[:, 1]).any(axis=2).all(axis=1).mean()
    assert collision_rate > 0.995 and collision_rate == pytest.approx(
        similarity.chance_of_meeting(0.75), abs=0.003
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (1, "other"),
        (None, "other"),
        (None, "alone"),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [(1, "A b"), (1, "other"), (None, "alone"), (3, None), (4, None)]
    )


def test_empty_input(spark):
    assert find_near_duplicate_texts(create_df(spark, [])).collect() == []
