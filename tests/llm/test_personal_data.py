"""Test PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import random
import re
import time

import pytest

from tariffloom.llm.personal_data import find, redact
from tariffloom.llm.recognizers import RECOGNIZERS
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
)
from tests.support.query_plans import get_physical_plan


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

# Maps each input text to its expected redacted output, or None if it should be unchanged.
REDACTIONS = {
    "😀 to a.b@mail.test, or +61 (3) 5550 1234.": "😀 to [EMAIL], or [PHONE].",
    "from 10.0.0.007 and not 10.0.0.256": "from [IP] and not 10.0.0.256",
    "a@b.c_d@e.f @g.h@i.j": "[EMAIL][EMAIL] @[EMAIL]",
    "root@10.0.0.1 only": "[EMAIL] only",
    "4111 1111 1111 1111 and 4111 1111 1111 1112": "[CARD] and 4111 1111 1111 1112",
    "Visa 4111 1111 1111 1111 12/29": "Visa [CARD] 12/29",
    "totals 4111 1111 1111 1111 12": None,
    "a@example.com +1 (202) 555-0143 4111111111111111": "[EMAIL] [PHONE] [CARD]",
    "+1 (202) 555-0143 4111111111111112": "[PHONE] 4111111111111112",
    "Pay GB82 WEST 1234 5698 7654 32 TODAY": "Pay [IBAN] TODAY",
    "DE89370400440532013000, not DE89370400440532013001": "[IBAN], not DE89370400440532013001",
    "call me on (03) 5550 1234": "call me on [PHONE]",
    "we sold 350 550 1234 of them": None,
    "at 2001:db8::8a2e:370:7334 by 12:30:45, x[1::2]": "at [IP] by 12:30:45, x[1::2]",
    "hers is 219-09-9999, never 666-09-9999": "hers is [NATIONAL_ID], never 666-09-9999",
    "part 219-09-9999": None,
    "TFN 123 456 782, TFN 123 456 783": "TFN [NATIONAL_ID], TFN 123 456 783",
    "there are 123 456 782 grains": None,
    "12345678Z y 12345678A": "[NATIONAL_ID] y 12345678A",
    "n° 1 84 12 76 451 089 46": "n° [NATIONAL_ID]",
    "born on 29/02/1984; née le 29/02/1983": "born on [BIRTH_DATE]; née le 29/02/1983",
    "opened on 1984-02-29": None,
    'API_KEY = "9f8e7d6c5b4a39281706f5e4d3c2"': 'API_KEY = "[SECRET]"',
    "see 9f8e7d6c5b4a39281706f5e4d3c2": None,
    f"use AKIA{'X' * 16}, not AKIA{'X' * 15}": f"use [SECRET], not AKIA{'X' * 15}",
    "the key is well-known-and-often-repeated-2": None,
}


def base_spans_by_brute_force(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_text(seed: int) -> str:
    rng = random.Random(seed)
    fragments = [
        *"@@..--  ++()_é😀\n:",
        "a",
        "b.c",
        "0",
        "7",
        "25",
        "300",
        "1.2.",
        "4111",
        "5550 1",
    ]
    return "".join(rng.choices([*fragments * 3, *REDACTIONS], k=120))


def test_base_spans_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (seed, generate_random_text(seed)) for seed in range(600)
    ]
    spans_df = find(make_documents_df(spark, rows))
    expected = [(doc_id, base_spans_by_brute_force(text)) for doc_id, text in rows]
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.base])
        for row in spans_df.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert {kind for _, spans in expected for kind, _, _ in spans} == BASE_RULES.keys()
    assert "Exchange" not in get_physical_plan(spans_df)


def test_trigger_prefilter_does_not_drop_spans(spark):
    docs = make_documents_df(
        spark, [(seed, generate_random_text(seed)[:70]) for seed in range(3000)]
    )
    unfiltered_recognizers = [
        recognizer._replace(trigger="") for recognizer in RECOGNIZERS
    ]
    assert (
        find(docs, threshold=0).collect()
        == find(docs, unfiltered_recognizers, threshold=0).collect()
    )


def test_redaction_uses_checksums_and_context(spark):
    redacted_rows = (
        redact(make_documents_df(spark, list(enumerate(REDACTIONS))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted_rows] == [
        expected or text for text, expected in REDACTIONS.items()
    ]


def test_context_words_are_weighted_by_proximity_and_base_spans_are_kept(spark):
    templates = [
        "server {}",
        "server is now at {}",
        "{}",
        "{} is our version",
        "version {}",
    ]
    docs = make_documents_df(
        spark, [(i, template.format("1.2.3.4")) for i, template in enumerate(templates)]
    )
    scores = [
        span.score
        for row in find(docs).orderBy("doc_id").collect()
        for span in row.spans
    ]
    assert scores == [1.0, 0.92, 0.6, 0.25, 0.2]


def test_redact_preserves_text_without_pii_and_handles_edge_cases(spark):
    rows = make_edge_case_rows() + [(seed, prose(seed, 300)) for seed in range(20)]
    actual = redact(make_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, [], text or "") for doc_id, text in rows
    )
    assert redact(make_documents_df(spark, [])).collect() == []

    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, string(X'FF' || binary(' a@b.c')) AS text"
    )
    assert redact(invalid_utf8_df).first().text == "\ufffd [EMAIL]"


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "+1(", "@a.b", "a:"])
def test_repetitive_input_is_scanned_in_linear_time(spark, unit):
    text = unit * (1_000_000 // len(unit)) + "\nend@mail.test 1.2.3.4"
    start_time = time.monotonic()
    (spans,) = (
        find(make_documents_df(spark, [(1, text)]))
        .selectExpr("slice(spans, -2, 2)")
        .first()
    )
    assert [text[span.start : span.end] for span in spans] == [
        "end@mail.test",
        "1.2.3.4",
    ]
    assert time.monotonic() - start_time < 60
