"""Test high-confidence PII against reference regexes, and other PII against handwritten cases.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import random

import numpy as np
import pytest

from listing_lake.llm import queries
from listing_lake.llm.label_model import fit_label_model
from listing_lake.llm.pii import detect_pii, fit_pii_models
from tests.llm import brute_force, texts


def make_pem_block(label):
    return f"-----BEGIN {label}-----\n{'MadeUp' * 9}\n{'NoKey' * 9}\nEnd=\n-----END {label}-----"


MASKING_CASES = {
    "🏡 é ann@mail.example, 10.0.0.255!": "🏡 é [EMAIL], [IP]!",
    "Pay 4111 1111 1111 1111 or +1 (415) 555-0100.": "Pay [CARD] or [PHONE].",
    "1.2.3.4@host.example wins": "[EMAIL] wins",
    "10.0.0.1 4111111111111111 paid": "[IP] [ADJOINING_CARD] paid",
    "Call (415) 555-0100 now": "Call [LOCAL_PHONE] now",
    "Dear John Smith, hello": "Dear [NAME], hello",
    "who lives at 12 Elm Street": "who lives at [STREET]",
    "SSN 123-45-6789": "SSN [ACCOUNT]",
    'token = "0a1b2c3d4e5f60718293"': 'token = "[SECRET]"',
    "set password=not-a-real-one1 here": "set password=[SECRET] here",
    "born on 12/03/1985, moved 2001-02-03": "born on [BIRTH_DATE], moved 2001-02-03",
    "host 2001:db8::8a2e:7334 is 00:00:5e:00:53:af": "host [DEVICE_ADDRESS] is [DEVICE_ADDRESS]",
    "write to ann dot lee at example dot com now": "write to [SPELLED_EMAIL] now",
    "by ann [at] mail [dot] example.": "by [SPELLED_EMAIL].",
    "see https://ann:not-real@localhost/x": "see https://[LOGIN]@localhost/x",
    f"Use\n{make_pem_block('RSA PRIVATE KEY')}\nwith care": "Use\n[PRIVATE_KEY]\nwith care",
}
NON_PII_TEXTS = [
    "version 1.2.3.256 of order 4111111111111112 on 01.02.2023",
    "Licensed under the General Public License in New York",
    "commit 0a1b2c3d4e5f60718293a4b5, note: everything",
    "the server log at 12:30:45 names std::vector and face::add",
    "a dot marks the link, so look at example.com or https://user:password@localhost",
    make_pem_block("PUBLIC KEY"),
    *texts.EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def results(spark):
    rng = random.Random(9)
    fragments = [
        *"0123456789 -.+@()a_é\n",
        "255.",
        "1.",
        "4111111111111111",
        "a@b.c",
        "+1 234 567 ",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)
    ]
    long_texts = [
        "7" * 20_000,
        "1 " * 20_000,
        "a@" + "b." * 20_000,
        "1.1.1.1, é " * 3000,
    ]
    long_texts += [
        "a at b" + " dot c" * 20_000,
        "a:" * 20_000,
        "-----BEGIN X-----" + " k: v" * 20_000,
    ]
    corpus = [
        *MASKING_CASES,
        *NON_PII_TEXTS,
        *fuzz_texts,
        *long_texts,
        "0255.00.1.1 a@b.c_d@e.f",
    ]
    docs = texts.documents(spark, corpus)
    result_df = detect_pii(docs, fit_pii_models(docs))
    return dict(
        zip(
            corpus,
            texts.collect_sorted_by_id(result_df, "personal_data", "masked_text"),
            strict=True,
        )
    )


def test_high_confidence_spans_match_reference_regexes(results):
    for text, (spans, _) in results.items():
        high_confidence_spans = [span[:3] for span in spans if span.certain]
        assert high_confidence_spans == brute_force.find_high_confidence_pii(text), text


def test_masks_pii_and_preserves_other_text(results):
    assert {text: results[text][1] for text in MASKING_CASES} == MASKING_CASES
    assert [results[text] for text in NON_PII_TEXTS] == [
        ([], text) for text in NON_PII_TEXTS
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(10)
    accuracy = np.array([0.95, 0.8, 0.6, 0.7])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracy, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_accuracy, _ = fit_label_model(
        patterns, counts, np.zeros(len(counts), bool)
    )
    assert estimated_accuracy == pytest.approx(accuracy, abs=0.02)


def test_query_returns_all_high_confidence_spans(spark, data_dirs):
    rows = (
        queries.personal_data_spans(spark, data_dirs["medium"])
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(
        rows,
        texts.read_table_columns(data_dirs["medium"], "documents")["text"],
        strict=True,
    ):
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_high_confidence_pii(text)
        ]
        assert row.base_sha256 == brute_force.sha256(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(
                span.startswith(pii_type) for span in spans
            )
