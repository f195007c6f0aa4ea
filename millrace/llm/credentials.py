"""Detect and redact secrets and related credential parts in text.

Strong patterns are sufficient on their own. Weak ones, such as a username, a host or forty random characters, are
reported only if an interval join finds a complementary part in the same scope, by default at any distance. A scope
ends at a blank line, a section header or a horizontal rule. The join runs locally on each text, so there is no shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct

from millrace.llm.common.frames import with_fields
from millrace.llm.common.workers import make_arrow_udf

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTS = {IDENTIFIER: {SECRET}, SECRET: {IDENTIFIER, ENDPOINT}, ENDPOINT: {SECRET}}
PLACEHOLDER = "[SECRET]"

_FINDINGS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "role": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)
_SCOPE_END = re.compile(r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}\]|---)")


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of credential part. The span is the ``part`` group if present, else the whole match.

    Patterns must be valid in both RE2, which pre-filters the texts, and Python's ``re``, which locates the spans.
    """

    kind: str
    role: str
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    strong: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of leftmost non-overlapping matches that pass `accepts`. Rejected matches are not retried."""
        pattern = re.compile(self.pattern, re.ASCII)
        return (
            match.span(pattern.groupindex.get("part", 0))
            for match in filter(self.accepts, pattern.finditer(text))
        )


def _looks_random(match: re.Match) -> bool:
    value = match["part"]
    return (
        all(
            any(map(predicate, value))
            for predicate in (str.isupper, str.islower, str.isdigit)
        )
        and len(set(value)) >= 20
    )


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""(?P<part>[^\s"',;&\[\]]{3,})"""
_SCHEME = r"\b[a-z][a-z0-9+]{1,20}://"
_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
# Config key names for each part of a credential.
_ACCOUNT_NAMES = "user(?:_?name)?|login|uid|(?:client|app|key|account)_?s?id"
_KEY_NAMES = "pass(?:word|wd|phrase)?|pwd|(?:secret|access|private|account)_?key"
_HOST_NAMES = "host(?:name)?|server|endpoint"

RULES = (
    Rule("assign", SECRET, _ASSIGNMENT, lambda match: len(match[2]) >= 6, strong=True),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    Rule("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(?:\b|_)(?:{_ACCOUNT_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}",
    ),
    Rule("session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    Rule("url_user", IDENTIFIER, rf"{_SCHEME}(?P<part>[^\s:/@]+):[^\s/@]+@"),
    Rule("key", SECRET, rf"(?i)(?:\b|_)(?:{_KEY_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}"),
    Rule(
        "random_key",
        SECRET,
        r"(?:^|[^A-Za-z0-9+/])(?P<part>[A-Za-z0-9+/]{40})(?:$|[^A-Za-z0-9+/])",
        _looks_random,
    ),
    Rule("url_password", SECRET, rf"{_SCHEME}[^\s:/@]*:(?P<part>[^\s/@\[\]]+)@"),
    Rule(
        "url_host",
        ENDPOINT,
        rf"{_SCHEME}(?:[^\s/@]+@)?(?P<part>[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
    ),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(?:\b|_)(?:{_HOST_NAMES}){_ASSIGNMENT_OPERATOR}(?P<part>[a-z0-9-]+\.[a-z0-9.:-]*[a-z0-9])",
    ),
)
STRONG_KINDS = tuple(rule.kind for rule in RULES if rule.strong)


class _Part(NamedTuple):
    start: int
    rule: int
    end: int


def with_secrets(docs: DataFrame, reach: int | None = None) -> DataFrame:
    """Add ``secrets``: the findings in ``text`` (``kind``, ``role``, ``start``, ``end``), sorted by start, then rule.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Matches of the same kind never overlap. Strong
    matches are always reported. Weak ones need a complementary match in the same scope, within ``reach`` characters if
    set. Null or empty texts have no findings, and long texts are not truncated. All rows are preserved, including
    duplicates, and empty input gives empty output. An existing ``secrets`` column is replaced.
    """
    return_type = (
        "secrets array<struct<kind string, role string, start bigint, end bigint>>"
    )
    return with_fields(
        docs,
        make_arrow_udf(docs.sparkSession, partial(_detect_secrets, reach), return_type)(
            "text"
        ),
    )


def redact_secrets(
    docs: DataFrame, reach: int | None = None, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace `with_secrets` findings in ``text`` with ``placeholder``, merging overlaps. Other text is unchanged."""
    redact_udf = make_arrow_udf(
        docs.sparkSession, partial(_redact_texts, reach, placeholder), "string"
    )
    return with_fields(docs, struct(coalesce(redact_udf("text"), "text").alias("text")))


def _detect_secrets(reach: int | None, texts: pa.Array) -> pa.Array:
    findings = [[]] * len(texts)
    for row_index, _, parts in _scan(texts, reach):
        findings[row_index] = [
            (RULES[rule].kind, RULES[rule].role, start, end)
            for start, rule, end in parts
        ]
    return pa.record_batch({"secrets": pa.array(findings, _FINDINGS)}).to_struct_array()


def _redact_texts(reach: int | None, placeholder: str, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for those the pre-filter skips to avoid sending them back to the JVM."""
    redacted = [None] * len(texts)
    for row_index, text, parts in _scan(texts, reach):
        segments, cursor = [], 0
        for start, _, end in parts:
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        redacted[row_index] = placeholder.join([*segments, text[cursor:]])
    return pa.array(redacted, pa.string())


def _scan(texts: pa.Array, reach: int | None) -> Iterator[tuple[int, str, list[_Part]]]:
    """Yield the row index, text and sorted findings for each text containing a strong match or a possible secret."""
    prefilter_pattern = "|".join(
        _to_subpattern(rule.pattern)
        for rule in RULES
        if rule.strong or rule.role == SECRET
    )
    row_indices = np.flatnonzero(_matches(texts, prefilter_pattern))
    candidates = texts.take(row_indices)
    rule_masks = np.stack(
        [_matches(candidates, rule.pattern) for rule in RULES], axis=1
    )
    for row_index, text, rule_mask in zip(
        row_indices.tolist(), candidates.to_pylist(), rule_masks
    ):
        rule_indices = np.flatnonzero(rule_mask).tolist()
        parts = [
            _Part(start, rule, end)
            for rule in rule_indices
            for start, end in RULES[rule].spans(text)
        ]
        scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
        yield row_index, text, _filter_linked_parts(
            _drop_redundant_parts(parts),
            scope_ends,
            len(text) if reach is None else reach,
        )


def _to_subpattern(pattern: str) -> str:
    return f"(?:{pattern.replace('?P<part>', '')})"


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


class _IntervalIndex:
    """Index of intervals that answers overlap queries, endpoints inclusive, in logarithmic time."""

    def __init__(self, intervals: Iterator[tuple[int, int]]):
        sorted_intervals = sorted(intervals)
        self._starts = [start for start, _ in sorted_intervals]
        self._furthest_ends = list(
            accumulate((end for _, end in sorted_intervals), max)
        )

    def touch(self, start: int, end: int) -> bool:
        num_candidates = bisect_right(self._starts, end)
        return num_candidates > 0 and self._furthest_ends[num_candidates - 1] >= start


def _drop_redundant_parts(parts: list[_Part]) -> list[_Part]:
    """Drop weak parts that overlap a strong part, and return the rest sorted."""
    strong_spans = _IntervalIndex(
        (start, end) for start, rule, end in parts if RULES[rule].strong
    )
    return sorted(
        part
        for part in parts
        if RULES[part.rule].strong
        or not strong_spans.touch(part.start + 1, part.end - 1)
    )


def _filter_linked_parts(
    parts: list[_Part], scope_ends: list[int], reach: int
) -> list[_Part]:
    """Keep strong parts, and weak parts that have a complementary part within ``reach`` in the same scope."""

    def to_scoped_interval(part: _Part) -> tuple[int, int]:
        # Offset each scope by more than `reach` so that one distance check also enforces the same-scope condition.
        shift = bisect_right(scope_ends, part.start) * (reach + 1)
        return part.start + shift, part.end + shift

    def has_complement(part: _Part) -> bool:
        start, end = to_scoped_interval(part)
        return complements_by_role[RULES[part.rule].role].touch(
            start - reach, end + reach
        )

    complements_by_role = {
        role: _IntervalIndex(
            to_scoped_interval(part)
            for part in parts
            if RULES[part.rule].role in complement_roles
        )
        for role, complement_roles in COMPLEMENTS.items()
    }
    return [part for part in parts if RULES[part.rule].strong or has_complement(part)]
