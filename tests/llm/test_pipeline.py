from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stintwise.llm.token_store import TokenStore
from stintwise.sources.scratch import materialize
from tests.helpers import collect_row_counts
from tests.llm.samples import EDGE_CASE_ROWS, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
ITEMS_SCHEMA = "item_id bigint, text string"

CLEAN_DOCS = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 300)]
# "zorblat" is a made-up placeholder for a toxic term.
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id)} zorblat") for doc_id in range(300, 360)
]
DUPLICATE_DOCS = [(400, generate_text(100)), (401, generate_text(101) + " and more")]
DUPLICATE_ROW = (4, generate_text(2))
CONTAMINATED_DOCS = [
    (500, f"{generate_text(500)} {generate_text(9, 20)} {generate_text(501)}")
]


@pytest.fixture
def raw_corpus(table, documents, corpus_folder):
    def write_corpus(rows):
        docs = documents(rows).withColumns(
            {"source": (F.col("doc_id") % 3).cast("string"), "lang": F.lit("en")}
        )
        labels = [
            *[(doc_id, 0) for doc_id, _ in CLEAN_DOCS[:150]],
            *[(doc_id, 1) for doc_id, _ in TOXIC_DOCS[:50]],
        ]
        return corpus_folder(
            documents=docs,
            labels=table(LABELS_SCHEMA, labels),
            benchmark=table(ITEMS_SCHEMA, [(1, generate_text(9, 20))]),
        )

    return write_corpus


def test_each_stage_filters_expected_rows_and_remaining_rows_are_tokenized(
    spark, raw_corpus, encode, tmp_path
):
    folder = raw_corpus(
        [*EDGE_CASE_ROWS, *CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.schema == input_docs.schema
        assert not collect_row_counts(docs) - collect_row_counts(input_docs)
        removed_by_stage[name] = collect_row_counts(
            input_docs.select("doc_id", "text")
        ) - collect_row_counts(docs.select("doc_id", "text"))
    assert 20 < removed_by_stage.pop("mixing").total() < len(CLEAN_DOCS)
    assert removed_by_stage == {
        "toxicity": Counter(TOXIC_DOCS),
        "near_duplicates": Counter([*DUPLICATE_DOCS, DUPLICATE_ROW]),
        "decontamination": Counter(CONTAMINATED_DOCS),
    }

    index_df = corpus_pipeline.run(spark, folder, store=str(tmp_path / "store"))
    expected = Counter(
        (row.doc_id, len(encode(row.text)) + 1) for row in docs.collect()
    )
    assert collect_row_counts(index_df.select("doc_id", "n_tokens")) == expected
    assert (
        TokenStore(spark, str(tmp_path / "store")).documents().count()
        == expected.total()
    )


def test_empty_corpus_returns_empty_index(spark, raw_corpus):
    index_df = corpus_pipeline.run(spark, raw_corpus([]))
    assert (index_df.columns, index_df.collect()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )
