import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm.pii.classifier import train_span_classifier
from ledgerloom.llm.pii.detection import detect_pii, redact_personal_data
from ledgerloom.llm.pii.label_model import estimate_reliabilities
from ledgerloom.llm.pii.patterns import find_base_spans, find_candidate_spans
from ledgerloom.llm.queries import personal_data_spans
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose

# All names, numbers, addresses and keys in this file are synthetic test data.
PII_CASES = [
    ("name", "Dear {},", "Maria Schmidt"),
    ("national_id", "her SSN is {} now", "219-09-9999"),
    ("local_phone", "call {} today", "(212) 555-0147"),
    ("account", "IBAN: {} thanks", "DE89 3704 0044 0532 0130 00"),
    ("birth_date", "he was born {} there", "1984-03-09"),
    ("ipv6", "from host {} again", "2001:db8::8a2e:370:7334"),
    ("secret", 'token = "{}" ok', "4f9a1c77be02d3568a90cc1e27f4b6d8a1b2c3d4"),
    ("address", "she lives at {} now", "12 Maple Street"),
    ("masked_email", "write to {} soon", "jo [at] example [dot] com"),
]
NON_PII_TEXTS = [
    "see commit 9d1e07c3a4b5f6e7d8c9b0a1f2e3d4c5b6a79881 for it",
    "order 482113907 was released 2021-04-01 at 10:15:30",
    "under the GNU General Public License, Version 2.0.",
    "the Blue Mountains rise in Chapter 12",
]


def is_luhn_valid(digits):
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (
        sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)
    ) % 10 == 0


def reference_base_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    sentences = [
        template.format(value) for _, template, value in PII_CASES
    ] + NON_PII_TEXTS
    known_names = [
        f"{rng.choice(['Anna', 'Luis', 'John'])} {rng.choice(['Weber', 'Jones'])}"
        for _ in range(40)
    ]
    texts = [
        f"{prose(n, 20)} {sentences[n % len(sentences)]} {prose(-n, 20)}"
        for n in range(130)
    ]
    return train_span_classifier(
        documents(
            spark, texts + [f"our patient {name} was admitted" for name in known_names]
        )
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@@..- +(é0a",
                "a@b.c",
                "1.2",
                "255",
                "256",
                "4111111111111111",
                "+49 30 123",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert find_base_spans(text) == reference_base_spans(text)


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "1 ", "a@", "+1", "Ab", "a.", "a dot ", "a1", "f:", "Abc Def "],
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * (300_000 // len(unit)) + " 1"
    start_time = time.process_time()
    find_candidate_spans(text, find_base_spans(text))
    assert time.process_time() - start_time < 5


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_detects_pii_in_unseen_texts_without_false_positives(spark, classifier):
    texts = (
        [
            f"{prose(900, 9)} 😀 {template.format(value)}"
            for _, template, value in PII_CASES
        ]
        + NON_PII_TEXTS
        + EDGE_CASE_TEXTS
    )
    docs = documents(spark, texts).withColumn("spans", F.lit(0))
    rows = detect_pii(docs, classifier).sort("doc_id").collect()
    actual = [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]
    assert actual == [[(kind, value)] for kind, _, value in PII_CASES] + [[]] * len(
        NON_PII_TEXTS + EDGE_CASE_TEXTS
    )


def test_classifier_detects_unknown_name_from_context(spark, classifier):
    docs = documents(
        spark, ["our patient Zoltan Quibble was admitted", "the Zoltan Quibble range"]
    )
    redacted = [
        row.text
        for row in redact_personal_data(docs, classifier).sort("doc_id").collect()
    ]
    assert redacted == ["our patient [NAME] was admitted", "the Zoltan Quibble range"]


def test_secret_containing_card_number_is_fully_redacted(spark, classifier):
    docs = documents(spark, ['token = "4f9a1c77be0d4012888888881881c1e27f4b6d8a" ok'])
    assert (
        redact_personal_data(docs, classifier).first().text == 'token = "[SECRET]" ok'
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = documents(
        spark, ["é 1.2.3.4@example.com, +1 (017) 555-7713.", *EDGE_CASE_TEXTS]
    )
    untrained_classifier = train_span_classifier(docs.limit(0))
    rows = (
        redact_personal_data(docs.union(docs), untrained_classifier)
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in rows[::2]] == [
        "é [EMAIL], [PHONE].",
        *EDGE_CASE_TEXTS,
    ] and rows[::2] == rows[1::2]


def test_personal_data_spans_returns_counts_digest_and_span_list(spark, tmp_path):
    documents(spark, ["1.2.3.4@b.c Mrs. Mary Jones", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first, second = personal_data_spans(spark, str(tmp_path)).sort("doc_id").collect()
    assert first[1:] == (
        1,
        1,
        0,
        0,
        hashlib.sha256(b"email:0:11,ip:0:7").hexdigest(),
        "email:0:11,ip:0:7,name:17:27",
    )
    assert second[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
