"""Build a token store from raw documents: filter toxicity, deduplicate, decontaminate, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS STORE

``CORPUS`` holds the tables ``documents``, ``labels`` and ``benchmark``. Each stage reads the full output of the
previous one and is materialized as Parquet, so losing an executor only recomputes the current stage. See the operators'
docstrings for how nulls, empty texts and duplicate rows are handled. The first four stages preserve all columns.
"""

import argparse
import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stintwise.llm.corpus import load, ensure_min_partitions
from stintwise.llm.decontamination import ContainmentSpec, drop_contaminated
from stintwise.llm.mixing import MixTargets, mix_documents
from stintwise.llm.near_duplicates import drop_near_duplicates
from stintwise.llm.queries import (
    DECISION_THRESHOLD,
    BALANCED_MIX_TARGETS,
    build_token_store_index,
)
from stintwise.llm.toxicity import drop_toxic, fit_toxicity_model
from stintwise.session import build_session
from stintwise.sources.scratch import (
    delete_scratch_dir,
    frees_scratch,
    materialize,
    release,
    new_scratch_path,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    docs = ensure_min_partitions(docs)
    return drop_toxic(
        docs,
        fit_toxicity_model(docs, load(spark, sf_dir, "labels")),
        DECISION_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, and log the items that removed the most documents.

    Items with fewer than five words are ignored, because such a short match is not evidence of leakage.
    """
    return drop_contaminated(
        ensure_min_partitions(docs),
        load(spark, sf_dir, "benchmark"),
        ContainmentSpec(min_item_words=5),
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    targets: MixTargets = BALANCED_MIX_TARGETS,
) -> DataFrame:
    """Sample to target weights by source, language and topic. Infeasible targets fail unless gaps are allowed."""
    return mix_documents(ensure_min_partitions(docs), targets)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write the token store, by default to scratch space, and return its index as read back from the files."""
    return build_token_store_index(
        ensure_min_partitions(docs), store or new_scratch_path(spark)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


@frees_scratch
def run(
    spark: SparkSession,
    sf_dir: str,
    store: str | None = None,
    targets: MixTargets = BALANCED_MIX_TARGETS,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    stage_kwargs = {"mixing": {"targets": targets}, "token_output": {"store": store}}
    *filter_stages, output_stage = (
        partial(stage, spark, sf_dir=sf_dir, **stage_kwargs.get(name, {}))
        for name, stage in STAGES
    )
    docs = load(spark, sf_dir, "documents")
    for stage in filter_stages:
        previous_docs = docs
        docs = materialize(stage(docs))
        release(previous_docs)
    return output_stage(docs)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a token store."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("store", help="new folder for the token store")
    parser.add_argument(
        "--targets",
        type=lambda text: MixTargets(**json.loads(text)),
        default=BALANCED_MIX_TARGETS,
        help='the mix as JSON, such as {"source": {"web": 4, "books": 1}, "token_share": 0.3}',
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stintwise").setLevel(logging.INFO)
    spark = build_session()
    try:
        index_df = run(spark, args.corpus, args.store, args.targets)
        index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
    finally:
        delete_scratch_dir(spark)


if __name__ == "__main__":
    main()
