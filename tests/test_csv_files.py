"""Test that CSV files are parsed consistently with Python's csv module, regardless of how Spark splits them."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stintwise.functions.csv_text import NULL_MARKERS
from stintwise.sources import csv as csv_source
from stintwise.sources.csv import CsvFiles, read_csv
from stintwise.sources.scratch import materialize
from tests.helpers import count_jobs, get_physical_plan, collect_row_counts
from tests.test_ingest import parse_csv_records

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(params=["whole files", "splits of 13 bytes"])
def any_division(request, configure):
    if request.param != "whole files":
        configure(MAX_PARTITION_BYTES_KEY, 13)
        configure("spark.sql.files.openCostInBytes", 0)
        configure("spark.sql.files.maxPartitionNum", 16)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


def generate_csv_text(seed, n_records):
    """Generate CSV with quoted line breaks, header-like values, stray quotes, blank lines and mixed line endings."""
    rng = random.Random(seed)

    def random_field():
        if rng.random() < 0.5:
            return rng.choice(["", "7", " x ", '5" rim', 'a""b', "é\\"])
        tokens = rng.choices(
            ["\n", "\r\n", "\r", '""', ",", "a", "\na,b,c\n", "😀"], k=rng.randrange(6)
        )
        return f'"{"".join(tokens)}"'

    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
    return "a,b,c\n" + "".join(
        f"{random_field()},{random_field()},{random_field()}{rng.choice(line_endings)}"
        for _ in range(n_records)
    )


def reference_numbered_records(text):
    _, *records = parse_csv_records(text)
    return [
        (record_no, *[None if field in NULL_MARKERS else field for field in record])
        for record_no, record in enumerate(records, 1)
    ]


def test_records_and_record_numbers_are_independent_of_file_splits(
    spark, tmp_path, any_division
):
    texts = [generate_csv_text(seed, 25) for seed in range(3)]
    for index, text in enumerate(texts[:2]):
        (tmp_path / f"{index}.csv").write_bytes(text.rstrip("\r\n").encode())
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(texts[2].encode()))
    expected = Counter(
        row for text in texts for row in reference_numbered_records(text)
    )
    assert (
        collect_row_counts(CsvFiles(spark, str(tmp_path)).rows("record_no")) == expected
    )


def test_multiline_records_above_broadcast_threshold_are_not_shuffled_by_file_name(
    spark, tmp_path, configure
):
    text = "lap,note\n" + "".join(
        f'{lap},"in\nout {lap * 7919}"\n{lap},plain\n' for lap in range(20_000)
    )
    (tmp_path / "notes.csv").write_text(text)
    configure("spark.sql.autoBroadcastJoinThreshold", "40k")
    df = CsvFiles(spark, str(tmp_path)).rows("record_no")
    assert sorted(map(tuple, df.collect())) == reference_numbered_records(text)
    assert "Exchange hashpartitioning" not in get_physical_plan(df)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, any_division):
    (tmp_path / "a.csv").write_text("x,y,x,\n1,2,3,4\n")
    (tmp_path / "b [1] %20+.csv").write_text("\ny,x\n6,5\n8\n")
    (tmp_path / "c.csv").write_text('\ufeff"z",x\r\n9,0\r\n')
    (tmp_path / "empty.csv").write_text("")
    files = CsvFiles(spark, str(tmp_path))
    assert files.rows().columns == ["x", "y", "x", "", "z"]
    assert collect_row_counts(files.rows()) == Counter(
        [
            ("1", "2", "3", "4", None),
            ("5", "6", *[None] * 3),
            (None, "8", *[None] * 3),
            ("0", *[None] * 3, "9"),
        ]
    )
    header_sizes_df = (
        files.listing()
        .join(files.headers(), "file_path", "left")
        .select("file_name", F.array_size("headers"))
    )
    assert dict(header_sizes_df.collect()) == {
        "a.csv": 4,
        "b [1] %20+.csv": 2,
        "c.csv": 2,
        "empty.csv": None,
    }


def test_distinguishes_headers_that_differ_only_after_quoted_line_break(
    spark, tmp_path, any_division
):
    (tmp_path / "a.csv").write_text('"Race\nName",Stint,Laps\nEskar,1,44\n')
    (tmp_path / "b.csv").write_text('"Race\nName",Laps,Stint\nQuorrin,44,2\n')
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["Race\nName", "Stint", "Laps"]
    assert collect_row_counts(df) == Counter(
        [("Eskar", "1", "44"), ("Quorrin", "2", "44")]
    )


def test_job_count_and_plan_size_are_independent_of_distinct_header_count(
    spark, tmp_path
):
    def measure_read_cost(n_headers):
        input_dir = tmp_path / str(n_headers)
        input_dir.mkdir()
        for index in range(300):
            header = random.Random(index % n_headers).sample("abcdefgh", 8)
            (input_dir / f"{index}.csv").write_text(
                ",".join(header) + "\n" + ",".join(header).upper()
            )
        with count_jobs(spark) as jobs:
            df = read_csv(spark, str(input_dir)).select(*"abcdefgh")
            assert collect_row_counts(df) == {tuple("ABCDEFGH"): 300}
        return len(jobs), len(get_physical_plan(df).splitlines())

    assert measure_read_cost(300) == measure_read_cost(3)


def test_record_with_extra_fields_raises_or_is_quarantined(
    spark, tmp_path, any_division
):
    (tmp_path / "stops.csv").write_text(
        'stop,duration\n1,"22,5"\n2,23,456\n"3,,"\n4,24.0,\n'
    )
    files = CsvFiles(spark, str(tmp_path))
    for action in (files.rows().select("stop").collect, files.rows().count):
        with pytest.raises(
            Exception,
            match="stops.csv has a record with more fields than its header: (2,23|4,24)",
        ):
            action()
    assert collect_row_counts(files.fitting_rows()) == Counter(
        [("1", "22,5"), ("3,,", None)]
    )
    assert files.fitting_rows().count() == 2
    assert collect_row_counts(files.overlong_records().drop("file_path")) == Counter(
        [(2, "2,23,456"), (4, "4,24.0,")]
    )


def test_unclosed_quote_quarantines_only_the_rest_of_its_file(
    spark, tmp_path, any_division
):
    (tmp_path / "cut.csv").write_text('stop,note\n1,fine\n2,"slow\n3,late\n')
    (tmp_path / "whole.csv").write_text('stop,note\n4,"a\nb"\n')
    files = CsvFiles(spark, str(tmp_path))
    assert collect_row_counts(files.fitting_rows()) == Counter(
        [("1", "fine"), ("4", "a\nb")]
    )
    assert collect_row_counts(files.overlong_records().drop("file_path")) == Counter(
        [(2, '2,"slow'), (2, "3,late")]
    )
    with pytest.raises(Exception, match="cut.csv has a quote that is never closed"):
        files.rows().collect()


def test_rejects_files_without_valid_headers(spark, tmp_path, monkeypatch):
    (tmp_path / "blank.csv").write_text("\n\r\n")
    with pytest.raises(ValueError, match="has no header"):
        read_csv(spark, str(tmp_path))
    (tmp_path / "data.csv").write_text("1,2,3\n")
    monkeypatch.setattr(csv_source, "MAX_COLUMNS", 2)
    with pytest.raises(ValueError, match="start with a header"):
        read_csv(spark, str(tmp_path))
