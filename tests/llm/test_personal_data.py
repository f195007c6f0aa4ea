"""Tests for PII detection and redaction. All addresses, numbers and accounts are fake."""

import re
from random import Random

from millrace.llm.personal_data import redact_personal_data, with_personal_data
from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support.frames import get_query_plan

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def certain_by_brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    scanned_df = with_personal_data(
        with_conflicting_columns(create_df(spark, enumerate(texts)))
    )
    assert not re.search("Exchange|Python|Arrow", get_query_plan(scanned_df))
    return [
        spans
        for _, spans in sorted(scanned_df.select("doc_id", "personal_data").collect())
    ]


def test_high_confidence_pii_matches_reference_rules(spark):
    rng = Random(9)
    fragments = [
        *"@@...  -+(_\n😀٣",
        "a",
        "b.c",
        "0",
        "1",
        "25",
        "255",
        "256",
        "0007",
        "1.2.",
        "+49 30",
        " test ",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(5000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"{'0' * 30}1.2.3.4",
        f"12345 {CARD_NUMBER}",
    ] * 2
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [certain_by_brute_force(text or "") for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_checksums_and_context_determine_additional_pii_kinds_and_scores(spark):
    expected = {
        CARD_NUMBER: [("card", 0.8)],
        f"my Visa is {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the order": [("card", 0.6)],
        f"card{' ' * 40}{CARD_NUMBER}": [("card", 0.8)],
        "card 4111 1111 1111 1112": [],
        "to GB82 WEST 1234 5698 7654 32 or IBAN GB82WEST12345698765432": [
            ("iban", 1.0),
            ("iban", 1.0),
        ],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "123-45-6789 and (202) 555-0142 and 378282246310005": [],
        "SSN: 123-45-6789": [("ssn", 0.6)],
        "SSN: 000-45-6789": [],
        "Téléphone (202) 555-0142": [("local_phone", 0.6)],
        "call +1 (202) 555-0142": [("phone", 1.0)],
        "amex 378282246310005": [("short_card", 0.7)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, expected)
    ]
    assert dict(zip(expected, actual)) == expected


def test_handles_long_repetitive_texts_and_many_findings(spark):
    long_texts = [
        fragment * 100_000 + " @ a@b.c"
        for fragment in ("1", "1 ", "a", "a.", "1.1.x", "+1")
    ] + ["a@" + "b." * 100_000]
    *long_text_spans, repeated_email_spans = collect_pii_spans(
        spark, [*long_texts, "é a@b.c" * 20_000]
    )
    assert [[span.kind for span in spans] for spans in long_text_spans] == [
        ["email"]
    ] * len(long_texts)
    assert [span.start for span in repeated_email_spans] == list(range(2, 140_000, 7))


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    texts = [f"😀 a@10.0.0.1 paid {CARD_NUMBER}.", "x@y.invalid", "clean", "", None]
    redacted_df = redact_personal_data(create_df(spark, enumerate(texts)))
    assert [row.text for row in redacted_df.collect()] == [
        "😀 [EMAIL] paid [CARD].",
        "[EMAIL]",
        "clean",
        "",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_pii_spans(spark, []) == []
