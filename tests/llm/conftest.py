import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stintwise.llm.corpus import BROADCAST_LIMIT_CONF
from stintwise.llm.queries import load_default_vocabulary
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def documents(table):
    """Build a DataFrame from (doc_id, text) rows, with extra columns that collide with internal column names."""
    return lambda rows: table(DOCS_SCHEMA, rows).select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


@pytest.fixture(scope="session")
def odd_docs(documents):
    return documents(EDGE_CASE_ROWS)


@pytest.fixture
def corpus_folder(tmp_path):
    """Write each DataFrame to Parquet under its keyword name and return the directory."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


@pytest.fixture(params=["broadcast", "shuffled"])
def both_joins(request, configure):
    """Run a test twice: with the defaults, and with broadcast joins disabled."""
    if request.param == "shuffled":
        configure(BROADCAST_LIMIT_CONF, -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Encode a whole text directly with the tokenizer to get its reference token IDs."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
