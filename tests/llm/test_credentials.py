"""Tests for secret detection and redaction. All credentials, hosts and accounts are fake."""

import re
from random import Random

from millrace.llm.credentials import STRONG_KINDS, redact_secrets, with_secrets
from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support.frames import get_query_plan

FAKE_ACCESS_KEY_ID = "AKIA" + "TEST" * 4
FAKE_SECRET_KEY = "made/Up0Key1For2The3Tests4only5+JQXZwvb6"


def collect_secrets(spark, texts):
    scanned_df = with_secrets(
        with_conflicting_columns(create_df(spark, enumerate(texts)))
    )
    assert "Exchange" not in get_query_plan(scanned_df)
    return [row.secrets for row in scanned_df.orderBy("doc_id").collect()]


def strong_by_brute_force(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind in range(3)
        for match in matches[kind]
    )
    return [(STRONG_KINDS[kind], start, end) for start, kind, end in spans]


def test_strong_findings_match_reference_regexes(spark):
    rng = Random(8)
    fragments = [
        *"==::  \"'\n.é😀x",
        "token",
        "ToKeN",
        "to\u212aen",
        "api_key",
        "passwd",
    ]
    fragments += ["AKIA", "ABC12345", "0abcdef1"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(6000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        "a" * 200_000,
        "token " * 50_000 + f"😀 secret: {FAKE_ACCESS_KEY_ID}",
    ] * 2
    actual = [
        [(s.kind, s.start, s.end) for s in spans if s.kind in STRONG_KINDS]
        for spans in collect_secrets(spark, texts)
    ]
    assert actual == [strong_by_brute_force(text or "") for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(STRONG_KINDS)


def test_weak_findings_require_complementary_match_in_same_scope(spark):
    expected = {
        FAKE_SECRET_KEY: [],
        "user = alice at host = db.example.invalid": [],
        "pwd = tulip and pass = daisy": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("random_key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID} {'x' * 40}": [("access", FAKE_ACCESS_KEY_ID)],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("random_key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("random_key", FAKE_SECRET_KEY),
        ],
        "[a]\nuser=alice\n[b]\nuser=bob\npwd=tulip": [
            ("account", "bob"),
            ("key", "tulip"),
        ],
        "password=tulips host: db.example.invalid": [
            ("assign", "password=tulips"),
            ("host", "db.example.invalid"),
        ],
        "see pg://bob:tulip@db.example.invalid:5432/x": [
            ("url_user", "bob"),
            ("url_password", "tulip"),
            ("url_host", "db.example.invalid:5432"),
        ],
    }
    for text, spans in zip(expected, collect_secrets(spark, expected), strict=True):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected[
            text
        ]


def test_redacts_secret_at_any_distance_from_complementary_match_in_scope(spark):
    # Fake temporary credentials.
    template = "<SecretAccessKey>{}</SecretAccessKey>\n<SessionToken>{}</SessionToken>\n<AccessKeyId>{}</AccessKeyId>"
    tokens = ["MadeUp" * 100, "MadeUp" * 10_000]
    docs_df = create_df(
        spark,
        enumerate(
            template.format(FAKE_SECRET_KEY, token, "ASIA" + "TEST" * 4)
            for token in tokens
        ),
    )
    expected = [template.format("[SECRET]", token, "[SECRET]") for token in tokens]
    assert [row.text for row in redact_secrets(docs_df).collect()] == expected


def test_max_match_distance_is_configurable(spark):
    docs_df = create_df(
        spark,
        [
            (gap, f"{FAKE_ACCESS_KEY_ID}{' ' * gap}{FAKE_SECRET_KEY}")
            for gap in (200, 201)
        ],
    )
    kinds = [
        [span.kind for span in row.secrets]
        for row in with_secrets(docs_df, reach=200).collect()
    ]
    assert kinds == [["access", "random_key"], ["access"]]


def test_links_many_credentials_without_pairwise_comparison(spark):
    assert len(collect_secrets(spark, ["user=alice pwd=tulip " * 20_000])[0]) == 40_000


def test_redaction_removes_all_findings_and_preserves_clean_texts(spark):
    texts = [
        f"😀 token = '{'ab' * 20}' and {FAKE_ACCESS_KEY_ID}.",
        "user=alice pwd=tulip",
        "clean",
        "",
        None,
    ]
    redacted_df = redact_secrets(create_df(spark, enumerate(texts)))
    expected = [
        "😀 [SECRET]' and [SECRET].",
        "user=[SECRET] pwd=[SECRET]",
        "clean",
        "",
        None,
    ]
    assert [row.text for row in redacted_df.collect()] == expected
    assert collect_secrets(spark, expected) == [[]] * len(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_secrets(spark, []) == []
