"""All credentials in this module are fake test data."""

import math
import random
import re
import string
from collections import Counter
from itertools import product

import pytest

from docflock.llm.secret_scan import (
    ALLOW_LIST,
    ENTROPY_RULES,
    PATTERN_RULES,
    EntropyRule,
    PatternRule,
    scan_secrets,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_KINDS = [
    "assign",
    "access",
    "hex",
    "entropy_hex",
    "entropy_base64",
    "entropy_base36",
]
RANDOM_KEY = "q7Zx3Kp9Lm2Vb8Nc4Rt6Yw1Hs5Jd0Gf"


def shannon_entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def brute_force(text):
    """Return the expected secret spans, recomputing the entropy of each window from scratch."""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) > 7
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 15
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 31
    ]
    masks_by_kind = {rule.kind: bytearray(len(text)) for rule in ENTROPY_RULES}
    for rule in ENTROPY_RULES:
        mask = masks_by_kind[rule.kind]
        for run in re.finditer(f"[{rule.characters}]{{{rule.window},}}", text):
            if not any(
                re.search(entry, run[0]) for entry in ALLOW_LIST + rule.allow_list
            ):
                for start in range(run.start(), run.end() - rule.window + 1):
                    if (
                        shannon_entropy(text[start : start + rule.window])
                        >= rule.min_bits - 1e-9
                    ):
                        mask[start : start + rule.window] = b"x" * rule.window
    for kind, mask in masks_by_kind.items():
        spans += [(kind, *m.span()) for m in re.finditer(b"x+", mask)]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def collect_spans(spark, rows, **options):
    results = scan_secrets(documents(spark, rows), **options).collect()
    return [(row.doc_id, list(map(tuple, row.spans))) for row in results]


def get_optimized_plan(spark, **options):
    result_df = scan_secrets(documents(spark, [(1, "text")]), **options)
    return result_df._jdf.queryExecution().optimizedPlan().toString()


def test_spans_match_brute_force(spark):
    rng = random.Random(1)

    def make_random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    def make_random_fragment():
        literals = [
            "token",
            "API_KEY",
            "Secret",
            "paſſword",
            "'",
            '"',
            " ",
            ": ",
            "=",
            "😀",
            "\n",
        ]
        generated = [
            "AKIA" + make_random_string("ABC123", 16),
            make_random_string("0123456789abcdef", 50),
            make_random_string(string.ascii_letters + string.digits, 200),
            make_random_string("ab1", 40),
        ]
        return rng.choice(literals + generated)

    rows = [
        (n, "".join(make_random_fragment() for _ in range(25))) for n in range(150)
    ] + make_edge_case_rows()
    rows += [(200, "token: secret: abcdefghij"), (201, "é token = 'abcdefgh' " * 5000)]
    rows += [(202, "".join(rng.choices(string.ascii_letters[:28] + "123", k=20_000)))]
    expected = [(doc_id, brute_force(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(SECRET_KINDS)
    assert_same_rows(collect_spans(spark, rows), expected)


def test_detects_key_inside_long_low_entropy_string(spark):
    ((_, [(kind, start, end)]),) = collect_spans(
        spark, [(1, "z" * 500 + RANDOM_KEY + "z" * 500)]
    )
    assert kind == "entropy_base64" and 490 < start <= 500 and 531 <= end < 541


def test_detects_short_and_single_case_tokens_but_not_identifiers(spark):
    rng = random.Random(2)
    single_case_alphabets = (string.ascii_lowercase, string.ascii_uppercase)
    alphabets = [
        letters + string.digits
        for letters in ("abcdef", string.ascii_letters, *single_case_alphabets)
    ]
    token_formats = [
        (alphabet, length) for alphabet in alphabets for length in (16, 20, 23, 24, 32)
    ]
    rows = [
        (format_id, f"see {''.join(rng.choices(alphabet, k=length))} here")
        for format_id, (alphabet, length) in enumerate(token_formats)
        for _ in range(200)
    ]
    rows.append((-1, "getElementsByTagName incomprehensibility docs/getting-started"))
    hit_counts = Counter(
        format_id for format_id, spans in collect_spans(spark, rows) if spans
    )
    assert (
        sorted(hit_counts) == list(range(len(token_formats)))
        and min(hit_counts.values()) >= 195
    )


def test_allow_list_only_suppresses_entropy_spans(spark):
    rows = [(1, f"token={RANDOM_KEY}"), (2, f"sha256-{RANDOM_KEY}")]
    assign_span = ("assign", 0, 37)
    entropy_span = ("entropy_base64", 6, 37)
    assert collect_spans(spark, rows) == [(1, [assign_span, entropy_span]), (2, [])]
    assert collect_spans(spark, rows[:1], allow_list=["^q7Z"]) == [(1, [assign_span])]


def test_character_run_rules_share_single_regex_scan(spark):
    plan = get_optimized_plan(spark, patterns=PATTERN_RULES[1:])
    assert len(re.findall(r"regexp_extract_all\([^#]*\btext#", plan)) == 1


def test_offsets_are_correct_at_text_boundaries_and_around_special_characters(spark):
    tokens = [
        RANDOM_KEY,
        "incomprehensibility",
        "AKIA7Q2M9X4B1Z8K",
        "9f3c07ab5e1d4862" * 2,
    ]
    separators = [" ", "\0", "\n", "é", "😀", "😀😀", "\\", "]", "\x7f", ""]
    rows = [(1, sep.join(tokens)) for sep in separators] + [
        (2, sep + RANDOM_KEY + sep) for sep in separators
    ]
    rows += [(3, token[:length]) for token in tokens for length in (15, 16, 31, 32)]
    rows += [
        (None, "incomprehensibility " * 200 + RANDOM_KEY)
    ] * 2 + make_edge_case_rows(100)
    assert_same_rows(
        collect_spans(spark, rows),
        [(doc_id, brute_force(text)) for doc_id, text in rows],
    )


def test_custom_rules_support_any_character_class_and_length(spark):
    patterns = [
        PatternRule("pin", r"(?<=pin )\d+"),
        PatternRule("id", "x+", characters="x"),
    ]
    entropy_rules = [
        EntropyRule("signs", r"\p{Punct}", 6, 2.2),
        EntropyRule("greek", "α-ω", 2, 0.5),
    ]
    rows = [(1, "αβγ ^]\\&&[ pin 42 x"), (2, None)]
    expected = [(1, [("signs", 4, 10), ("pin", 15, 17), ("id", 18, 19)]), (2, [])]
    assert (
        collect_spans(
            spark, rows, patterns=patterns, entropy=entropy_rules, allow_list=[]
        )
        == expected
    )
    assert collect_spans(spark, rows, patterns=[], entropy=entropy_rules[1:]) == [
        (1, []),
        (2, []),
    ]


def test_assignment_regex_is_guarded_by_prefilter(spark):
    plan = get_optimized_plan(spark, patterns=PATTERN_RULES[:1], entropy=[])
    assert re.search(r"WHEN \(+Contains\(.*RLIKE\(.* THEN .*regexp_extract_all\(", plan)


def test_assignment_prefilter_has_no_false_negatives(spark):
    names = [
        "password",
        "PASSWD",
        "Secret",
        "toKen",
        "apikey",
        "API_KEY",
        "key",
        "paſſword",
    ]
    quotes = ["", "'", '"', "''"]
    spaces = ["", " ", "  ", " " * 300, "\t"]
    variants = product(
        ["", "😀 a:b\n"], names, quotes, spaces, ":=", ["1234567", " 'abcdefgh"]
    )
    rows = list(enumerate(map("".join, variants))) + make_edge_case_rows(100)
    expected = [(doc_id, brute_force(text)) for doc_id, text in rows]
    assert sum(len(spans) for _, spans in expected) == 288
    assert_same_rows(collect_spans(spark, rows, entropy=[]), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_spans(spark, []) == []


def test_rejects_window_that_would_overflow_counters():
    with pytest.raises(ValueError, match="window"):
        EntropyRule("long", "a-z", 128, 4.0)
