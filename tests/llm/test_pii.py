import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.llm.pii import PiiDetector
from frostline.llm.pii_model import LABELERS, PRIOR, estimate_reliabilities
from frostline.llm.queries import personal_data_spans
from frostline.llm.tables import read_table
from tests.llm.plain_pii import PATTERNS, is_valid_match, find_reference_spans
from tests.llm.support import by_id, documents, numbered, sha256, table, write_corpus
from tests.support import plan_of, to_sorted_tuples

# All names, addresses, numbers and credentials in this file are synthetic.
REDACTION_CASES = {
    "😀 Mail jo.doe@mail.example.com or call +1 (202) 555-0143.": "😀 Mail [EMAIL] or call [PHONE].",
    "4111 1111 1111 1111 from 192.0.2.7": "[CARD] from [IP]",
    "pay by 4012 8801 7355 2061 12/29": "pay by [CARD] 12/29",
    "overlap 192.0.2.7@example.org.": "overlap [EMAIL].",
    "Dear Maria Schmidt, call 202-555-0143 today.": "Dear [NAME], call [PHONE] today.",
    "Our patient lives at 12 Elm Tree Road in town.": "Our patient lives at [ADDRESS] in town.",
    "Write to jo (at) gmail (dot) com soon.": "Write to [EMAIL] soon.",
    "SSN: 219-09-9999; IBAN DE89 3704 0044 0532 0130 00.": "SSN: [NATIONAL_ID]; IBAN [IBAN].",
    'api_key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'api_key = "[SECRET]"',
}
NON_PII_TEXTS = [
    "Released under the General Public License, version 3, on 2024-03-11 in New York.",
    "Fixed in commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 for build 10.0.19045.3803.",
    "Order 4111 1111 1111 1112 weighs 1 200 000 000 kg; see ISBN 978-3-16-148410-0.",
]


def generate_adversarial_texts():
    rng = random.Random(2)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 ",
        "(",
        "0",
        "25",
        "256",
        "1.2.3.",
        "😀",
        "\n",
    ]
    fragments += ["4111111111111111", "55555", "0000000"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ]
    long_texts = [
        "1 " * 100_000,
        "a@" + "b." * 50_000,
        "+1" + " " * 50_000,
        "é a@b.c 1.2.3.4 " * 3000,
        "0" * 40 + "7.1.1.1",
    ]
    return [*random_texts, *long_texts, *REDACTION_CASES]


@pytest.fixture(scope="module")
def finder(spark, corpus_dir):
    return PiiDetector(read_table(spark, corpus_dir, "documents"))


def test_rule_based_spans_match_reference(spark, corpus, tmp_path):
    docs = corpus + numbered(generate_adversarial_texts(), 10**6)
    rows = by_id(personal_data_spans(spark, write_corpus(tmp_path, documents=docs)))
    assert len(rows) == len(docs)
    for doc in docs:
        row, expected_spans = rows[doc["doc_id"]], find_reference_spans(
            doc["text"] or ""
        )
        assert [
            span for span in row["spans"].split(",") if span in set(expected_spans)
        ] == expected_spans
        assert row["base_sha256"] == sha256(",".join(expected_spans))
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in PATTERNS
        )


def test_extra_spans_in_sample_corpus_are_only_secrets_and_valid_cards(
    spark, finder, corpus_dir
):
    for row in finder.find(
        read_table(spark, corpus_dir, "documents").fillna("")
    ).collect():
        extra_matches = [
            row.text[span.start : span.end]
            for span in row.spans
            if not span.certain and span.kind != "card"
        ]
        assert extra_matches == re.findall(
            r'(?i)token\S* (?:\| )?=\S* (?:\| )?"([0-9a-f]{40})"', row.text
        )
        cards = [
            row.text[span.start : span.end] for span in row.spans if span.kind == "card"
        ]
        assert cards == [
            number
            for number in re.findall(r"\b[0-9]{16}\b", row.text)
            if is_valid_match("card", number)
        ]


def test_redacts_with_detector_fitted_on_same_or_different_corpus(spark, finder):
    docs = documents(spark, [*REDACTION_CASES, *NON_PII_TEXTS, None, ""])
    for detector in (finder, PiiDetector(docs)):
        redacted = [
            text
            for _, text in to_sorted_tuples(detector.redact(docs), "doc_id", "text")
        ]
        assert redacted == [*REDACTION_CASES.values(), *NON_PII_TEXTS, None, ""]


def test_fully_redacts_long_text_and_preserves_extra_columns(spark, finder):
    docs = table(spark, "documents", [{"text": "😀é a@b.c " * 3000}] * 2).withColumn(
        "spans", F.lit("mine")
    )
    assert (
        to_sorted_tuples(finder.redact(docs), "doc_id", "text", "spans")
        == [(None, "😀é [EMAIL] " * 3000, "mine")] * 2
    )


def test_expectation_maximization_distinguishes_reliable_and_noisy_labelers():
    rng = np.random.default_rng(0)
    pii_vote_rates = [0.9, 0.8, 0.7, 0.5, 0.02, 0.02, 0.02]
    non_pii_vote_rates = [0.02, 0.02, 0.02, 0.5, 0.3, 0.3, 0.3]
    is_pii = rng.random(20_000) < 0.3
    votes = (
        rng.random((len(is_pii), len(LABELERS)))
        < np.where(is_pii[:, None], pii_vote_rates, non_pii_vote_rates)
    ) * 1.0
    model, posteriors = estimate_reliabilities(
        votes, np.ones(len(votes)), np.zeros(len(votes))
    )
    likelihood_ratios = model.on_personal / model.on_other
    assert likelihood_ratios[:3].min() > 10 and likelihood_ratios[3] < 1.3
    assert ((posteriors > 0.5) != is_pii).sum() < 0.7 * (
        (PRIOR.posterior(votes) > 0.5) != is_pii
    ).sum()


def test_find_and_redact_use_no_python_udfs_or_shuffle(spark, finder, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    for plan in map(plan_of, (finder.find(docs), finder.redact(docs))):
        assert not any(
            keyword in plan
            for keyword in ("Python", "Arrow", "Pandas", "RDD", "Exchange")
        )
