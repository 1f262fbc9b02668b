import random
import re
from collections import Counter

from stintwise.llm.corpus import load
from stintwise.llm.license_templates import NOTICES, LicenseTemplate
from stintwise.llm.licenses import scan_licenses
from stintwise.llm.queries import license_findings
from tests.helpers import get_physical_plan, collect_row_counts
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, words

LICENSE_PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def reference_license_scan(doc_id, text):
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for label, phrase in LICENSE_PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_finds_all_key_phrase_occurrences(spark, documents, corpus_folder, both_joins):
    fragments = [
        "CC",
        "cc by",
        "BY",
        "General public",
        "license",
        "LİCENSE",
        "all",
        "rights reserved",
        "é",
        "7",
        "😀",
    ]
    rng = random.Random(0)
    texts = [
        "".join(
            fragment + rng.choice(" \n-_,\u00a0")
            for fragment in rng.choices(fragments, k=40)
        )
        for _ in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (5, "cc by"),
        (None, "cc by"),
        *[(9, "cc by " * 2000)] * 2,
        *enumerate(texts, 100),
    ]
    findings_df = license_findings(spark, corpus_folder(documents=documents(rows)))
    findings = findings_df.collect()
    assert Counter(row[:6] for row in findings) == Counter(
        reference_license_scan(*row) for row in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in findings
    )
    assert "Python" not in get_physical_plan(findings_df)


def test_query_matches_reference_scan_and_adds_labels(spark, folder):
    rows = load(spark, folder, "documents").select("doc_id", "text").collect()
    findings = license_findings(spark, folder).collect()
    assert Counter(row[:6] for row in findings) == Counter(
        reference_license_scan(*row) for row in rows
    )
    assert {"apache-2.0", "cc-by-nc", "gpl-3.0", "mit"} <= {
        label for row in findings for label in row.labels.split(",")
    }


def test_edited_notice_matches_as_one_span_across_nearby_diagonals(documents):
    notice = words(40, 52)
    passages = {
        1: notice,
        2: [*notice[:15], "some", "added", "words", *notice[15:35], *notice[37:]],
        3: notice[:30],
        4: [*notice[:26], *words(41, 100), *notice[26:]],
        5: [*notice, *words(42, 100), *notice],
    }
    docs_df = documents(
        [
            (doc_id, " ".join([generate_text(43, 10), *passage, generate_text(44)]))
            for doc_id, passage in passages.items()
        ]
    )
    scanned_df = scan_licenses(
        docs_df,
        [LicenseTemplate("blank", "?"), LicenseTemplate("own", " ".join(notice), 70)],
    )
    assert {
        row.doc_id: [(match.start, match.end, match.coverage) for match in row.matches]
        for row in scanned_df.collect()
    } == {
        1: [(10, 62, 1.0)],
        2: [(10, 63, 44 / 50)],
        3: [],
        4: [],
        5: [(10, 62, 1.0), (162, 214, 1.0)],
    }


def test_duplicate_rows_do_not_combine_into_a_match(documents):
    scanned_df = scan_licenses(
        documents([(1, "a b c x")] * 2), [LicenseTemplate("own", "a b c d")]
    )
    assert scanned_df.collect() == [(1, 4, [])] * 2


def test_each_notice_matches_its_own_template(documents):
    scanned_df = scan_licenses(
        documents([(doc_id, notice.text) for doc_id, notice in enumerate(NOTICES)]),
        NOTICES,
    )
    assert all(
        (0, row.doc_id, row.n_words, NOTICES[row.doc_id].label, 1.0) in row.matches
        for row in scanned_df.collect()
    )


def test_empty_documents_or_templates_return_no_matches(documents):
    assert scan_licenses(documents([])).isEmpty()
    assert collect_row_counts(
        scan_licenses(documents([(1, "cc by")]), []).selectExpr(
            "n_words", "size(matches)"
        )
    ) == {(2, 0): 1}
