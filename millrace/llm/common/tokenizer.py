"""Tokenize text using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.common.arrays import (
    byte_view,
    list_array,
    list_view,
    lengths_to_offsets,
)
from millrace.llm.common.chunk_table import ID_LIST, ChunkCache, split_chunks
from millrace.storage import files

_WORDS_PER_RUN = 64
# Possible UTF-8 lead bytes of whitespace characters.
_SPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Pattern that vocabularies with an end-of-word suffix use to match words and drop the whitespace between them.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps that process a word and its leading whitespace independently of context.
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORDWISE_STEPS = (
    *_WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class TextEncoder:
    """Encoder that produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    If the tokenizer processes words independently, each distinct word is encoded once per worker and cached, which is
    several times faster. Otherwise texts are encoded whole. Texts are never truncated or padded.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        config = json.loads(tokenizer_json)
        self._opens_word = _build_word_start_mask(config)
        self._token_bytes = _token_bytes(config) if self._opens_word.any() else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Nulls are treated as empty strings."""
        data, offsets = byte_view(texts)
        ids, id_offsets = list_view(
            self._words.encode(split_chunks(data, offsets, self._cuts(data)))
        )
        return np.insert(ids, id_offsets[1:], self._end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        whitespace_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        return whitespace_indices[self._opens_word[data[whitespace_indices + 1]]]

    def _one_by_one(self, words: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LIST)

    def _in_runs(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words and split the ids by byte offset. Matches `_one_by_one` at about half the cost."""
        data, offsets = byte_view(words)
        continues_run = np.isin(offsets[:-1], self._cuts(data)) & (np.diff(offsets) > 1)
        continues_run[::_WORDS_PER_RUN] = False
        ids, _ = list_view(
            self._one_by_one(
                split_chunks(
                    data, offsets[[0, -1]], offsets[:-1][~continues_run]
                ).values
            )
        )
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    @cached_property
    def _words(self) -> ChunkCache:
        return ChunkCache(
            self._one_by_one if self._token_bytes is None else self._in_runs
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def broadcast_encoder(
    spark: SparkSession, tokenizer_uri: str, end_id: int
) -> Broadcast[TextEncoder]:
    """Broadcast an encoder so that executors need no access to the file. Workers reuse it across tasks."""
    return spark.sparkContext.broadcast(
        TextEncoder(files.read_bytes(spark, tokenizer_uri).decode(), end_id)
    )


def _build_word_start_mask(config: dict) -> np.ndarray:
    """Return, for each byte value, whether it is safe to split before a space or newline followed by that byte."""

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    steps = [
        *_get_stage_steps(config["normalizer"], "normalizers"),
        *_get_stage_steps(config["pre_tokenizer"], "pretokenizers"),
    ]
    added_tokens = config["added_tokens"]
    can_split_words = (
        any(matches_any(step, _WORD_SPLITTERS) for step in steps)
        and all(matches_any(step, _WORDWISE_STEPS) for step in steps)
        and not config["model"].get("dropout")
        and not any(token["rstrip"] or token["normalized"] for token in added_tokens)
        and not any(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        )
    )
    mask = np.full(256, can_split_words)
    mask[
        _SPACE_LEAD_BYTES + [token["content"].encode()[0] for token in added_tokens]
    ] = False
    return mask


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless the tokenizer encodes every byte exactly once."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    is_plain_byte_bpe = (
        config["normalizer"] is None
        and pre_tokenizer["type"] == "ByteLevel"
        and model.get("type") == "BPE"
    )
    if (
        not is_plain_byte_bpe
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
    ):
        return None
    if not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])
