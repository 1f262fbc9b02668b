"""Tests for secret scanning. All keys, passwords and tokens in this module are synthetic."""

import base64
import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from stintwise.llm.corpus import load
from stintwise.llm.markov import (
    ALPHABET,
    generate_training_samples,
    fit_randomness_model,
)
from stintwise.llm.queries import secret_findings
from stintwise.llm.secret_scan import scan_secrets
from tests.helpers import get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, words

SAMPLES_SCHEMA = "sample string, is_random boolean"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def collect_pattern_findings(findings):
    return Counter(
        (
            *row[:5],
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            ),
        )
        for row in findings.collect()
    )


def test_pattern_findings_match_reference_scan(spark, documents, corpus_folder):
    fragments = [
        "token",
        "API_Key",
        "PassWd",
        "to\u212aen",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "ABCDEFG1",
        "0123456789ab",
        "abcde",
        "x",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(150)]
    texts += [
        "token=token: abcdefgh",
        "f" * 23,
        "f" * 24,
        "AKIA" + "7" * 15,
        "AKIA" + "7" * 16,
    ]
    rows = [*EDGE_CASE_ROWS, (9, "😀 secret=123456 " * 5000), *enumerate(texts, 100)]
    findings = secret_findings(spark, corpus_folder(documents=documents(rows)))
    assert collect_pattern_findings(findings) == Counter(
        reference_secret_scan(*row) for row in rows
    )
    assert "Python" not in get_physical_plan(findings)


def test_query_matches_reference_scan_with_few_false_positives(spark, folder):
    rows = load(spark, folder, "documents").select("doc_id", "text").collect()
    findings = secret_findings(spark, folder)
    assert collect_pattern_findings(findings) == Counter(
        reference_secret_scan(*row) for row in rows
    )
    assert (
        findings.filter("n_random > 0 AND n_assign + n_access + n_hex = 0").count()
        < len(rows) / 100
    )


def test_markov_model_distinguishes_unseen_keys_from_identifiers(documents):
    model = fit_randomness_model(
        generate_training_samples(
            documents([(doc_id, generate_text(doc_id, 400)) for doc_id in range(20)])
        )
    )
    rng = random.Random(1)
    keys = [
        encode_bytes(rng.randbytes(15)).decode()
        for encode_bytes in (base64.b64encode, base64.b32encode)
        for _ in range(50)
    ]
    keys += [rng.randbytes(10).hex() for _ in range(50)]
    case_styles = (
        "_".join,
        "-".join,
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "_".join(parts).upper(),
    )
    identifiers = [style(words(900 + i, 5)) for style in case_styles for i in range(40)]

    scanned_df = scan_secrets(
        documents(
            [
                (doc_id, f"é😀 {token}.")
                for doc_id, token in enumerate(keys + identifiers)
            ]
        ),
        model,
    )
    spans_by_doc = {doc_id: spans for doc_id, spans in scanned_df.collect() if spans}
    assert all(
        spans == [("random", 3, 3 + len(keys[doc_id]))]
        for doc_id, spans in spans_by_doc.items()
    )
    assert len(spans_by_doc) > 0.95 * len(keys)


def test_log_likelihood_ratio_matches_transition_counts(table, evaluate):
    samples = [
        ("ab", True),
        ("aa", False),
        ("ab", False),
        ("", True),
        (None, True),
        ("ab", None),
    ]
    model = fit_randomness_model(table(SAMPLES_SCHEMA, samples), smoothing=1e-9)
    ratios = evaluate(
        lambda col_name: model.log_likelihood_ratio(F.col(col_name)), ["a", "ab", "abz"]
    )
    assert ratios == pytest.approx([0, math.log(2), math.log(2)], abs=1e-4)


def test_empty_input_returns_no_findings(spark, documents, corpus_folder):
    assert secret_findings(spark, corpus_folder(documents=documents([]))).isEmpty()


def test_query_random_spans_match_reference_token_scoring(spark, folder):
    def score_token(token):
        states = [0, *[ALPHABET.index(char) + 1 for char in token]]
        return sum(
            log_ratios[prev_state * (len(ALPHABET) + 1) + state]
            for prev_state, state in pairwise(states)
        )

    docs = load(spark, folder, "documents")
    log_ratios = fit_randomness_model(generate_training_samples(docs)).log_ratios
    token_pattern = re.compile("[A-Za-z0-9+/_-]{16,}")
    candidates = [
        (row.doc_id, match)
        for row in docs.collect()
        for match in token_pattern.finditer(row.text or "")
    ]
    expected = {
        (doc_id, "random:{}:{}".format(*match.span()))
        for doc_id, match in candidates
        if score_token(match[0]) >= 10
    }
    spans = {
        (row.doc_id, span)
        for row in secret_findings(spark, folder).collect()
        for span in row.spans.split(",")
    }
    assert (
        expected
        and {(doc_id, span) for doc_id, span in spans if span.startswith("random")}
        == expected
    )
