"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

from matchlake.llm.personal_data import KINDS, find_pii_spans, redact_pii
from matchlake.llm.queries import personal_data_spans
from tests.llm.texts import documents, make_edge_case_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import read_rows

OBFUSCATED_PII = {
    "jo [at] mail (dot) example {DOT} org": "email",
    "jo dot doe at example dot org": "email",
    "jo @ example[.]org": "email",
    "jо＠ехample。org": "email",
    "j​o@example.org": "email",
    "ﬁona＠example.org": "email",
    "192 dot 0 dot two dot one": "ip",
    "１９２.０.２.٧": "ip",
    "four one one one 1111 1111 one-one-one-one": "card",
    "plus one 555 0100 123": "phone",
    "+49 null eins fünf 555 0100": "phone",
}


def is_luhn_valid(digits: str) -> bool:
    weighted_digits = [
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> str:
        return re.sub("[^0-9]", "", candidate)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 16 <= len(extract_digits(x)) <= 19
            and is_luhn_valid(extract_digits(x)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda x: 8 <= len(extract_digits(x)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def spans(spark, texts) -> list[list[tuple]]:
    rows = collect_rows(
        documents(spark, enumerate(texts)).select(find_pii_spans("text"))
    )
    return [[tuple(span.values()) for span in doc_spans] for (doc_spans,) in rows]


def test_unobfuscated_spans_are_validated_leftmost_regex_matches(spark):
    rng = random.Random(7)
    parts = [
        *"a1..@@+ -(é",
        "b.c",
        "255.",
        "256",
        "007.",
        "4111 1111 ",
        "1111",
        " one ",
        " dot ",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(5000)]
    expected = list(map(plain_spans, texts))
    assert {kind for doc_spans in expected for kind, _, _ in doc_spans} == set(KINDS)
    assert [
        [span[:3] for span in doc_spans if not span[3]]
        for doc_spans in spans(spark, texts)
    ] == expected


def test_obfuscated_spans_use_original_text_offsets(spark):
    prefix = "Ｓee ﬁve 🦊​, two three: "
    actual = spans(spark, [f"{prefix}{text}, thanks" for text in OBFUSCATED_PII])
    for (text, kind), doc_spans in zip(OBFUSCATED_PII.items(), actual):
        assert (kind, len(prefix), len(prefix) + len(text), True) in doc_spans


def test_does_not_flag_ordinary_prose(spark):
    prose = [
        "look at example.org",
        "we met at one on the dot today",
        "un 4111111111111110",
    ]
    assert spans(spark, prose) == [[], [], []]


def test_scans_edge_case_texts_in_linear_time(spark):
    texts = [text for _, text in make_edge_case_rows()]
    texts += [
        fragment * 100_000
        for fragment in ("1", "1.a", "@", "a@", " at ", "one ", "+1(")
    ]
    assert not any(spans(spark, texts))
    assert spans(spark, ["x" * 10**6 + "@a.b"]) == [[("email", 0, 10**6 + 4, False)]]
    assert spans(spark, []) == []


def test_redaction_masks_overlapping_spans_once(spark):
    texts = ["to jo dot doe@example.org or 192.0.2.1!", "nothing", None]
    redacted_df = documents(spark, enumerate(texts)).select(redact_pii("text"))
    assert collect_rows(redacted_df) == [
        ("to <EMAIL> or <IP>!",),
        ("nothing",),
        (None,),
    ]


def test_counts_and_digests_match_regex_reference_on_sample_data(spark, medium_data):
    expected = []
    for row in read_rows(medium_data, "documents"):
        doc_spans = plain_spans(row["text"])
        counts = (sum(span[0] == kind for span in doc_spans) for kind in KINDS)
        serialised_spans = ",".join(":".join(map(str, span)) for span in doc_spans)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
            )
        )
    assert_same_rows(personal_data_spans(spark, medium_data).drop("spans"), expected)
