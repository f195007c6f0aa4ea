"""Score toxicity with a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Each feature is an n-gram's saturated term frequency (TF), multiplied by the log ratio of its TF in toxic versus clean
texts. Logistic regression on these features then downweights redundant n-grams (Wang and Manning, "Baselines and
bigrams", 2012).

The saturated TF is the probability that the n-gram occurs in a paragraph-length sample of the text. For short texts
this approximates binary presence. For long texts it normalises by length, so scattered matches do not add up to a
toxic score.

Length normalisation would dilute a single abusive paragraph, so sliding windows over the text are scored as well. The
maximum window logit is reduced by a margin, which is calibrated on the maximum window logits of clean texts.
"""

import sys
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, log, when, xxhash64

from millrace.llm.common.arrays import list_array, text_slices
from millrace.llm.common.frames import (
    balanced_sample,
    repartition_if_small,
    with_fields,
)
from millrace.llm.common.model_files import load_arrays, save_arrays
from millrace.llm.common.workers import Batches, make_arrow_udf, map_batches
from millrace.plans.lineage import Workspace

PARAGRAPH_CHARACTERS = 400

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 18
_CHARACTERS_PER_CHUNK = 1 << 15
_SLICE_BYTES = 1 << 19
# Feature selection thresholds: minimum mean TF in toxic texts, log-count ratio and log-likelihood gain.
_MIN_SUPPORT = 0.01
_MIN_RATIO = 1.5
_MIN_SURPRISE = 3.0
_LASSO, _RIDGE = 0.02, 2.0
_FIT_STEPS = 200
_WEIGHT_STEP, _INTERCEPT_STEP = 0.05, 0.3
# Fraction of clean examples whose maximum window score is at most 0.5 after applying the margin.
_CLEAN_QUANTILE = 0.999


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the n-grams used as features, along with the n-gram ``lengths``."""

    lengths: tuple[int, ...]
    hashes: np.ndarray

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' sparse feature matrix in COO format: row indices, feature indices and saturated TFs."""
        features, term_freqs = [], []
        for text in texts.to_pylist():
            hashes, text_freqs = _extract_ngram_features(
                text or "", self.lengths, self._sieve
            )
            indices = np.minimum(
                np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
            )
            in_vocab = self.hashes[indices] == hashes
            features.append(indices[in_vocab])
            term_freqs.append(text_freqs[in_vocab])
        rows = np.repeat(
            np.arange(len(texts)), [len(row_features) for row_features in features]
        )
        return rows, np.concatenate(features), np.concatenate(term_freqs)

    def evidence(
        self, texts: pa.Array, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dot product of ``weights`` and saturated TFs for each full text and its highest-scoring window.

        Windows are one paragraph long with a half-paragraph stride. An n-gram belongs to the windows it starts in.
        """
        doc_scores, max_window_scores = np.zeros((2, len(texts)))
        for row, text in enumerate(texts.to_pylist()):
            code_points = _to_code_points(text or "")
            hashes, starts = _hash_ngrams(code_points, self.lengths, self._sieve)
            indices = np.minimum(
                np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
            )
            if not (in_vocab := self.hashes[indices] == hashes).any():
                continue
            features, counts = np.unique(indices[in_vocab], return_counts=True)
            doc_scores[row] = (
                _saturate_counts(counts, len(code_points)) * weights[features]
            ).sum()
            flat_indices = (
                starts[in_vocab] // (PARAGRAPH_CHARACTERS // 2) * len(weights)
                + indices[in_vocab]
            )
            flat_indices, counts = np.unique(
                np.append(flat_indices, flat_indices + len(weights)), return_counts=True
            )
            windows, features = np.divmod(flat_indices, len(weights))
            max_window_scores[row] = np.bincount(
                windows,
                _saturate_counts(counts, PARAGRAPH_CHARACTERS) * weights[features],
            ).max()
        return doc_scores, max_window_scores

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[_get_prefilter_buckets(self.hashes)] = True
        return prefilter


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: log-count ratios, weights of the ratio-scaled features, intercept and window margin."""

    vocabulary: Vocabulary
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float
    window_margin: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        doc_scores, max_window_scores = self.vocabulary.evidence(
            texts, self.ratios * self.weights
        )
        return _sigmoid(
            self.intercept
            + np.maximum(doc_scores, max_window_scores - self.window_margin)
        )

    def save(self, spark: SparkSession, uri: str) -> None:
        fields = asdict(self)
        save_arrays(spark, uri, **fields.pop("vocabulary"), **fields)

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> "ToxicityModel":
        arrays = load_arrays(spark, uri)
        if "window_margin" not in arrays:
            raise ValueError(
                f"{uri} holds no margin for windows; train the model again"
            )
        return cls(
            Vocabulary(tuple(arrays.pop("lengths").tolist()), arrays.pop("hashes")),
            **arrays,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_features: int = 2_048,
    lengths: Sequence[int] = (4, 5, 6, 7, 8),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1) from ``docs.text``, joined on ``doc_id``.

    The model is fitted on the full texts of at most ``max_rows`` labelled documents, up to half from each class.
    N-grams are counted on the executors, and only the matrix entries of the ``max_features`` most discriminative ones
    are collected. Null labels and labels with no matching document or text are ignored. Duplicate texts count once,
    as toxic if any copy is. If either class has no examples, the model scores every text 0.5.
    """
    spark, lengths = docs.sparkSession, tuple(lengths)
    sampled = balanced_sample(
        labels.select("doc_id", col("toxic").cast("boolean")),
        "toxic",
        "doc_id",
        max_rows,
    )
    labelled = (
        docs.select("doc_id", "text")
        .filter(col("text").isNotNull())
        .join(broadcast(sampled), "doc_id")
    )
    deduped = labelled.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("toxic").alias("toxic")
    )
    with Workspace(spark) as work:
        examples = work.materialise(
            deduped.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        n_toxic, n_clean = examples.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        if not (n_toxic and n_clean):
            return ToxicityModel(
                Vocabulary(lengths, np.empty(0, np.uint64)),
                np.empty(0),
                np.empty(0),
                0.0,
            )
        candidates = _find_frequent_ngrams(examples.filter("toxic"), n_toxic, lengths)
        vocabulary, ratios = _select_discriminative_ngrams(
            examples, candidates, n_toxic / (n_toxic + n_clean), max_features
        )
        is_toxic, rows, features, term_freqs = _build_training_matrix(
            examples, vocabulary
        )
        weights, intercept = _fit_logistic_regression(
            is_toxic, rows, features, term_freqs * ratios[features], len(ratios)
        )
        return _calibrate_model(
            ToxicityModel(vocabulary, ratios, weights, intercept),
            examples.filter("NOT toxic"),
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1. Higher means ``text``, or a paragraph-length window of it, is more likely toxic.

    Null or empty texts score the same as texts with no known n-grams, and long texts are never truncated. All rows are
    preserved, including duplicates, and empty input produces empty output. An existing ``score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.record_batch(
            {"score": broadcast_model.value.scores(texts)}
        ).to_struct_array()

    return with_fields(
        repartition_if_small(docs),
        make_arrow_udf(docs.sparkSession, score_texts, "score double")("text"),
    )


def _find_frequent_ngrams(
    toxic_examples: DataFrame, n_toxic: int, lengths: tuple[int, ...]
) -> Vocabulary:
    """Return the n-grams that meet the minimum support in toxic texts.

    A globally frequent n-gram is frequent in at least one slice, so each slice prunes its locally infrequent ones. A
    text's saturated TFs sum to at most `PARAGRAPH_CHARACTERS` per n-gram length, which bounds the result size
    (200,000 by default).
    """

    def find_locally_frequent(batches: Batches) -> Batches:
        for texts in (
            texts
            for batch in batches
            for texts in text_slices(batch["text"], _SLICE_BYTES)
        ):
            text_features = [
                _extract_ngram_features(text, lengths) for text in texts.to_pylist()
            ]
            hashes, term_freqs = map(np.concatenate, zip(*text_features))
            ngrams, indices = np.unique(hashes.view(np.int64), return_inverse=True)
            sums = np.bincount(indices, term_freqs, len(ngrams)).astype(float)
            yield pa.record_batch({"ngram": ngrams, "sum": sums}).filter(
                sums >= _MIN_SUPPORT * len(texts)
            )

    local_sums = map_batches(
        toxic_examples, find_locally_frequent, "ngram bigint, sum double"
    )
    sums = local_sums.groupBy("ngram").agg(F.sum("sum").alias("sum"))
    frequent = (
        sums.filter(col("sum") >= _MIN_SUPPORT * n_toxic).select("ngram").toArrow()
    )
    return Vocabulary(lengths, np.sort(frequent["ngram"].to_numpy().view(np.uint64)))


def _select_discriminative_ngrams(
    examples: DataFrame, candidates: Vocabulary, toxic_prior: float, max_features: int
) -> tuple[Vocabulary, np.ndarray]:
    """Return the top toxicity-associated candidates by log-likelihood gain, along with their log-count ratios."""
    partial_sums = map_batches(
        examples,
        partial(_sum_features_by_class, candidates),
        "feature bigint, toxic double, clean double",
    )
    sums = partial_sums.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")

    def compute_gain(count: Column, prior: float) -> Column:
        return when(
            count > 0, count * log(count / ((toxic + clean) * prior))
        ).otherwise(0)

    gain = compute_gain(toxic, toxic_prior) + compute_gain(clean, 1 - toxic_prior)
    ratio = log((toxic / toxic_prior + 1) / (clean / (1 - toxic_prior) + 1))
    ranked = sums.filter((gain >= _MIN_SURPRISE) & (ratio >= _MIN_RATIO)).orderBy(
        gain.desc(), "feature"
    )
    table = (
        ranked.limit(max_features)
        .select("feature", ratio.alias("ratio"))
        .toArrow()
        .sort_by("feature")
    )
    return (
        Vocabulary(candidates.lengths, candidates.hashes[table["feature"].to_numpy()]),
        table["ratio"].to_numpy(),
    )


def _sum_features_by_class(vocabulary: Vocabulary, batches: Batches) -> Batches:
    sums = np.zeros((2, len(vocabulary.hashes)))
    for batch in batches:
        for row, is_toxic in enumerate(batch["toxic"].to_pylist()):
            _, features, term_freqs = vocabulary.entries(batch["text"].slice(row, 1))
            sums[int(is_toxic), features] += term_freqs
    seen = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "toxic": sums[1, seen], "clean": sums[0, seen]}
    )


def _build_training_matrix(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Collect the labels and the sparse feature matrix (COO format), in an order independent of partitioning."""

    def build_sparse_rows(texts: pa.Array) -> pa.Array:
        rows, features, term_freqs = vocabulary.entries(texts)
        entries = pa.record_batch(
            {"feature": features, "strength": term_freqs}
        ).to_struct_array()
        return list_array(entries, np.searchsorted(rows, np.arange(len(texts) + 1)))

    entries_udf = make_arrow_udf(
        examples.sparkSession,
        build_sparse_rows,
        "array<struct<feature bigint, strength double>>",
    )
    table = examples.select(
        xxhash64("text").alias("order"), "toxic", entries_udf("text").alias("entries")
    ).toArrow()
    table = table.sort_by("order")
    entries = table["entries"].combine_chunks()
    columns = [
        table["toxic"],
        entries.value_parent_indices(),
        *entries.flatten().flatten(),
    ]
    return tuple(column.to_numpy() for column in columns)


def _fit_logistic_regression(
    labels: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression using Adam, with balanced class weights and non-negative coefficients."""
    sample_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    parameters, first_moment, second_moment = np.zeros((3, n_features + 1))
    weights = parameters[:-1]
    learning_rates = np.append(np.full(n_features, _WEIGHT_STEP), _INTERCEPT_STEP)
    for decay in np.linspace(1, 0, _FIT_STEPS, endpoint=False):
        logits = parameters[-1] + np.bincount(
            rows, values * weights[features], len(labels)
        )
        error = sample_weights * (_sigmoid(logits) - labels)
        grad = np.append(
            np.bincount(features, values * error[rows], n_features)
            + _RIDGE * weights
            + _LASSO,
            error.sum(),
        )
        first_moment += 0.3 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        parameters -= (
            decay * learning_rates * first_moment / np.sqrt(second_moment + 1e-12)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _calibrate_model(model: ToxicityModel, clean_examples: DataFrame) -> ToxicityModel:
    """Calibrate the window margin. Examples whose full text scores as toxic may be mislabelled and are excluded."""

    def compute_window_logits(batches: Batches) -> Batches:
        for batch in batches:
            doc_scores, max_window_scores = model.vocabulary.evidence(
                batch["text"], model.ratios * model.weights
            )
            yield pa.record_batch(
                {"worst": model.intercept + max_window_scores}
            ).filter(model.intercept + doc_scores < 0)

    logits = (
        map_batches(clean_examples, compute_window_logits, "worst double")
        .toArrow()["worst"]
        .to_numpy()
    )
    return (
        replace(
            model, window_margin=max(float(np.quantile(logits, _CLEAN_QUANTILE)), 0.0)
        )
        if len(logits)
        else model
    )


def _extract_ngram_features(
    text: str, lengths: tuple[int, ...], prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and saturated TFs of a text's n-grams, applying ``prefilter`` if given."""
    code_points = _to_code_points(text)
    hashes, counts = np.unique(
        _hash_ngrams(code_points, lengths, prefilter)[0], return_counts=True
    )
    return hashes, _saturate_counts(counts, len(code_points))


def _saturate_counts(counts: np.ndarray, text_length: int) -> np.ndarray:
    # Round to float32 so that float64 sums are exact and therefore independent of summation order.
    return (
        -np.expm1(-counts / max(text_length / PARAGRAPH_CHARACTERS, 1))
        .astype(np.float32)
        .astype(float)
    )


def _to_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased text, padded with a space on each side."""
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)


def _hash_ngrams(
    code_points: np.ndarray, lengths: tuple[int, ...], prefilter: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the hash and start offset of each n-gram that passes ``prefilter``. Non-alphanumerics count as spaces."""
    max_length = max(lengths)
    ngram_hashes = []
    starts = []
    for start in range(0, len(code_points), _CHARACTERS_PER_CHUNK):
        characters = _build_normalisation_table().take(
            code_points[start : start + _CHARACTERS_PER_CHUNK + max_length - 1]
        )
        hashes = np.zeros(len(characters) + 1, np.uint64)
        for length in range(1, max_length + 1):
            hashes = (hashes[:-1] + characters[length - 1 :]) * _HASH_MULTIPLIER
            if length in lengths:
                chunk_hashes = hashes[:_CHARACTERS_PER_CHUNK]
                indices = (
                    np.arange(len(chunk_hashes))
                    if prefilter is None
                    else prefilter.take(_get_prefilter_buckets(chunk_hashes)).nonzero()[
                        0
                    ]
                )
                ngram_hashes.append(chunk_hashes[indices])
                starts.append(start + indices)
    return np.concatenate(ngram_hashes), np.concatenate(starts)


@cache
def _build_normalisation_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalnum(code_points.view("U1")), code_points, ord(" ")
    ).astype(np.uint64)


def _get_prefilter_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
