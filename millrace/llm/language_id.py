"""Language identification with a byte-level CNN applied to sliding windows over the full text."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, greatest, lit, octet_length

from millrace.llm.byte_cnn import BLANK, ByteCnn, train_cnn
from millrace.llm.common.arrays import (
    byte_view,
    lengths_to_offsets,
    ragged_range,
    segment_sums,
)
from millrace.llm.common.frames import (
    balanced_sample,
    repartition_if_small,
    with_fields,
)
from millrace.llm.common.model_files import load_arrays, save_arrays
from millrace.llm.common.workers import make_arrow_udf

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER = r"\p{L}"
_WINDOWS_PER_TRAINING_TEXT = 4
# Lowercases ASCII letters and maps all other ASCII characters except the apostrophe to a space.
_FOLDED_BYTES = bytes(
    byte if byte > 127 or chr(byte) in f"{ascii_letters}'" else BLANK
    for byte in range(256)
).lower()
# UTF-8 lead bytes of all characters above the ASCII space.
_FIRST_BYTES = (*range(BLANK + 1, 0x80), *range(0xC0, 0x100))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier: the languages and lead bytes seen in training, and the CNN (None if there were none)."""

    languages: tuple[str, ...] = ()
    alphabet: tuple[int, ...] = ()
    network: ByteCnn | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` per text, weighting each window by its number of known characters."""
        label_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if self.network is not None:
            windows, offsets = _extract_windows(
                texts, stride=WINDOW_BYTES - len(self.network.filters) + 1
            )
            char_counts, known_counts = (
                _count_matching_bytes(windows, byte_values)
                for byte_values in (_FIRST_BYTES, self.alphabet)
            )
            weighted_probs = segment_sums(
                self.network.probabilities(windows) * known_counts[:, None], offsets
            )
            has_letter = (
                pc.match_substring_regex(texts, _LETTER)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            label_indices = has_letter * (1 + weighted_probs.argmax(axis=1))
            scores = (
                has_letter
                * weighted_probs.max(axis=1)
                / np.maximum(segment_sums(char_counts, offsets), 1)
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(label_indices)
        return pa.record_batch(
            {"lang_pred": predictions, "score": scores}
        ).to_struct_array()

    def save(self, spark: SparkSession, uri: str) -> None:
        fields = asdict(self)
        save_arrays(spark, uri, **(fields.pop("network") or {}), **fields)

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> "LanguageModel":
        arrays = load_arrays(spark, uri)
        languages, alphabet = (
            tuple(arrays.pop(name).tolist()) for name in ("languages", "alphabet")
        )
        return cls(languages, alphabet, ByteCnn(**arrays) if arrays else None)


def train_language_model(
    labelled_df: DataFrame,
    max_rows: int = 8_000,
    kernel_widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 400,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. Increase all four size parameters for dozens of languages.

    The network is fitted on at most ``max_rows`` distinct texts, sampled with an equal quota per language. Only four
    evenly spaced windows per text are collected to the driver. Rows with a null language or no letters are ignored.
    If no rows remain, the model predicts ``und`` for every text.
    """
    sample_df = balanced_sample(labelled_df, "lang", "text", max_rows).filter(
        col("text").rlike(_LETTER)
    )
    window_spacing = greatest(octet_length("text") - WINDOW_BYTES, lit(0)) / (
        _WINDOWS_PER_TRAINING_TEXT - 1
    )
    window_cols = [
        col("text")
        .cast("binary")
        .substr((window_spacing * i).cast("int") + 1, lit(WINDOW_BYTES))
        for i in range(_WINDOWS_PER_TRAINING_TEXT)
    ]
    examples = sample_df.select(
        col("lang").cast("string"), explode(array(*window_cols)).alias("window")
    ).toArrow()
    if not len(examples):
        return LanguageModel()
    examples = examples.sort_by([("lang", "ascending"), ("window", "ascending")])
    languages = examples["lang"].combine_chunks().dictionary_encode()
    windows, _ = _extract_windows(
        examples["window"].combine_chunks(), stride=WINDOW_BYTES
    )
    network = train_cnn(
        windows, languages.indices.to_numpy(), kernel_widths, filters_per_width, steps
    )
    alphabet = np.intersect1d(windows, _FIRST_BYTES)
    return LanguageModel(
        tuple(languages.dictionary.to_pylist()), tuple(alphabet.tolist()), network
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of ``text``, and ``score``, its confidence from 0 to 1.

    Characters from scripts not seen in training add no weight, so texts in those scripts score near 0. Texts that are
    null or have no letters get ``und`` with a score of 0. Long texts are not truncated, and ties go to the language
    that sorts first. All rows are preserved, including duplicates, and empty input gives empty output. Existing
    columns with the same names are replaced.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_arrow_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_fields(repartition_if_small(docs), predict_udf("text"))


def _count_matching_bytes(
    windows: np.ndarray, byte_values: tuple[int, ...]
) -> np.ndarray:
    mask = windows.tobytes().translate(
        bytes(byte in byte_values for byte in range(256))
    )
    return np.count_nonzero(np.frombuffer(mask, bool).reshape(windows.shape), axis=1)


def _extract_windows(texts: pa.Array, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised, space-padded byte windows covering every text, and the offsets of each text's windows."""
    data, offsets = byte_view(texts)
    window_counts = -(-np.diff(offsets) // stride)
    starts = (
        np.repeat(offsets[:-1], window_counts) + ragged_range(0, window_counts) * stride
    )
    normalised = np.frombuffer(
        data.tobytes().translate(_FOLDED_BYTES) + bytes(WINDOW_BYTES), np.uint8
    )
    windows = sliding_window_view(normalised, WINDOW_BYTES)[starts]
    windows[
        np.arange(WINDOW_BYTES)
        >= (np.repeat(offsets[1:], window_counts) - starts)[:, None]
    ] = BLANK
    return windows, lengths_to_offsets(window_counts)
