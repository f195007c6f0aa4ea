"""Detect personal data (PII) in text using built-in Spark functions: one projection, no shuffle and no Python UDFs.

For each kind of PII, a regex finds candidate spans, a validator such as a checksum confirms them, and context keywords
raise or lower the score. The patterns never backtrack over a run of characters, so runtime is linear in text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from millrace.functions.columns import evaluate_once
from millrace.llm.common.frames import with_fields

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS, CONTEXT_PENALTY = 0.3, 0.2
MIN_SCORE = 0.5

_FINDINGS = "array<struct<kind string, start bigint, end bigint, score double>>"
# Keywords suggesting that a nearby number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|test|version|serial|order|invoice|isbn|tracking"
)
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string has a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Return whether an IBAN has valid mod-97 check digits. The input must be uppercase with no spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _is_card(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: when(
        _has_digit_count(min_digits, max_digits)(value),
        passes_luhn(_extract_digits(value)),
    )


def _is_iban(value: Column) -> Column:
    iban = replace(value, lit(" "))
    return length(iban).between(15, 34) & passes_mod97(iban)


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of personal data.

    ``hint`` is a much cheaper prefilter regex: ``pattern`` runs only on texts that match it. Matches that pass
    ``is_valid`` get the base ``score``, which is raised by a nearby ``context`` keyword and lowered by a nearby
    negative keyword.
    """

    kind: str
    hint: str
    pattern: str
    score: float
    context: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_CARD_CONTEXT_WORDS = "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta"
_PHONE_CONTEXT_WORDS = "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono"
# These base scores are high enough to reach `MIN_SCORE` even with the context penalty.
HIGH_CONFIDENCE_RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "mail|email|contact|write|kontakt|courriel|correo",
    ),
    Recogniser(
        "ip",
        _DIGIT,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        "ip|address|host|client|server|adresse|dirección",
        lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    Recogniser(
        "card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9]){15,}+",
        0.8,
        _CARD_CONTEXT_WORDS,
        _is_card(16, 19),
    ),
    Recogniser(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        _has_digit_count(8, 15),
    ),
)
# A valid checksum is sufficient for an IBAN. The other kinds need a context keyword to reach `MIN_SCORE`.
ADDITIONAL_RECOGNISERS = (
    Recogniser(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        0.8,
        "iban|account|bank|konto|compte|cuenta",
        _is_iban,
    ),
    Recogniser(
        "short_card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.4,
        _CARD_CONTEXT_WORDS,
        _is_card(13, 15),
    ),
    Recogniser(
        "ssn",
        _DIGIT,
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        "ssn|social security",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Recogniser(
        "local_phone",
        _DIGIT,
        r"(?=[(0-9])(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)
RECOGNISERS = HIGH_CONFIDENCE_RECOGNISERS + ADDITIONAL_RECOGNISERS


def with_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``personal_data`` array with the ``kind``, ``start``, ``end`` and ``score`` of each finding.

    Findings are ordered by recogniser, then by start. Offsets are zero-based code point positions in ``text``, and
    ``end`` is exclusive. Matches of the same kind are leftmost and non-overlapping; if a match fails validation, its
    substrings are not retried.

    Null or empty text has no findings, and long text is never truncated. All rows are preserved, including duplicates,
    and empty input produces empty output. An existing ``personal_data`` column is overwritten.
    """
    return with_fields(
        docs,
        struct(
            _detect_personal_data(col("text"), recognisers, min_score).alias(
                "personal_data"
            )
        ),
    )


def redact_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each finding in ``text`` with a tag such as ``[EMAIL]``. Nulls and texts without findings are unchanged."""
    text = col("text")

    def replace_spans(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(
                    inputs["characters"],
                    (start + 1).cast("int"),
                    (end - start).cast("int"),
                ),
                "",
            )

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(inputs["covered"], index - 1), lit(0))
            tag = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(
            element_at(inputs["covered"], -1), size(inputs["characters"])
        )
        return concat(
            array_join(transform(inputs["spans"], render_segment), ""), suffix
        )

    def redact_text(spans: Column) -> Column:
        running_max_ends = _prefix_scan(spans["end"], greatest).alias("covered")
        inputs = struct(
            spans.alias("spans"), running_max_ends, split(text, "").alias("characters")
        )
        return when(size(spans) > 0, evaluate_once(inputs, replace_spans)).otherwise(
            text
        )

    def to_sortable_span(span: Column) -> Column:
        return struct(*[span[name].alias(name) for name in ("start", "end", "kind")])

    spans = sort_array(
        transform(_detect_personal_data(text, recognisers, min_score), to_sortable_span)
    )
    return with_fields(docs, struct(evaluate_once(spans, redact_text).alias("text")))


def _detect_personal_data(
    text: Column, recognisers: Sequence[Recogniser], min_score: float
) -> Column:
    hints = list(dict.fromkeys(recogniser.hint for recogniser in recognisers))

    def run_recognisers(hint_flags: Column) -> Column:
        findings_by_kind = [
            when(
                hint_flags[hints.index(recogniser.hint)],
                _score_matches(text, recogniser),
            ).otherwise(array().cast(_FINDINGS))
            for recogniser in recognisers
        ]
        return F.filter(
            concat(*findings_by_kind), lambda finding: finding["score"] >= min_score
        )

    return evaluate_once(array(*[text.rlike(hint) for hint in hints]), run_recognisers)


def _score_matches(text: Column, recogniser: Recogniser) -> Column:
    """Return all of a recogniser's matches as findings, with a null score for those that fail validation.

    Spark returns regex matches without their offsets. Splitting on the same pattern gives the gaps between matches:
    cumulative gap and match lengths yield the offsets, and the adjacent gaps supply each match's context.
    """

    def build_findings(parts: Column) -> Column:
        matches, gaps = parts["values"], parts["gaps"]

        def score_match(end: Column, index: Column) -> Column:
            context_size = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ",
                right(gaps[index], context_size),
                left(gaps[index + 1], context_size),
            )
            score = (
                lit(recogniser.score)
                + when(
                    _contains_keyword(context, recogniser.context), CONTEXT_BONUS
                ).otherwise(0)
                - when(
                    _contains_keyword(context, _NEGATIVE_CONTEXT_WORDS), CONTEXT_PENALTY
                ).otherwise(0)
            )
            return struct(
                lit(recogniser.kind).alias("kind"),
                (end - length(matches[index])).alias("start"),
                end.alias("end"),
                when(
                    recogniser.is_valid(matches[index]),
                    F.round(least(score, lit(1.0)), 6),
                ).alias("score"),
            )

        end_deltas = transform(
            matches,
            lambda value, index: (length(gaps[index]) + length(value)).cast("bigint"),
        )
        return transform(
            evaluate_once(end_deltas, lambda deltas: _prefix_scan(deltas, add)),
            score_match,
        )

    def score_if_matched(matches: Column) -> Column:
        parts = struct(
            matches.alias("values"), split(text, recogniser.pattern).alias("gaps")
        )
        return when(size(matches) > 0, evaluate_once(parts, build_findings)).otherwise(
            array().cast(_FINDINGS)
        )

    return evaluate_once(
        regexp_extract_all(text, lit(recogniser.pattern), 0), score_if_matched
    )


def _contains_keyword(context: Column, keywords: str) -> Column:
    return context.rlike(rf"(?iU)\b(?:{keywords})\b")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array, doubling the stride at each step (Hillis-Steele scan)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(acc[index - stride], value)
            ).otherwise(value),
        )

    return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)
