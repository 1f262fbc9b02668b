"""Test ingestion of delivered files against a record-by-record reference parser based on Python's csv module."""

import csv
import io
import math
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from stintwise.functions.csv_text import NULL_MARKERS
from stintwise.functions.headers import to_pascal_case, snake_name
from stintwise.jobs import ingest
from stintwise.queries import deliveries, feeds
from tests.helpers import collect_row_counts, run_sql

FILES_SCHEMA = "file_id bigint, csv_text string"


def parse_csv_records(text):
    return [
        record
        for record in csv.reader(io.StringIO((text or "").lstrip("\ufeff"), newline=""))
        if record
    ]


def number(field, whole=False):
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", (field or "").strip()
    ):
        return None
    value = float(field)
    return value if math.isfinite(value) and (value.is_integer() or not whole) else None


def to_typed_record(header, record):
    non_null_fields = [
        (snake_name(name), field)
        for name, field in zip(header, record)
        if field not in NULL_MARKERS
    ]
    get_field = dict(reversed(non_null_fields)).get
    race_key = get_field("race_name") and " ".join(
        get_field("race_name").lower().replace("grand prix", "gp").split()
    )
    season, stint, stint_length, pit_lap = (
        number(get_field(name), True)
        for name in ("season", "stint", "stint_length", "pit_lap")
    )
    measurements = (
        number(get_field(name))
        for name in ("air_temp_c", "humidity_pct", "avg_pit_stop_time")
    )
    return (
        season,
        get_field("race_name"),
        race_key,
        get_field("driver"),
        stint,
        get_field("tire_compound"),
        stint_length,
        pit_lap,
        *measurements,
    )


def reference_read_files(files):
    """Return the typed records and the (file_id, record_no) of each record with more fields than its header."""
    stints, overlong_keys = [], []
    for file_id, text in files:
        header, *records = parse_csv_records(text) or [[]]
        for record_no, record in enumerate(records, 1):
            if len(record) > len(header):
                overlong_keys.append((file_id, record_no))
            else:
                stints.append((file_id, record_no, *to_typed_record(header, record)))
    return stints, overlong_keys


def load_delivered_files(data_dir):
    return run_sql(
        data_dir, "FROM telemetry_files ORDER BY received_at, file_id"
    ).to_pylist()


def to_file_rows(files):
    return [(file["file_id"], file["csv_text"]) for file in files]


def test_ingested_and_quarantined_records_match_reference(spark, folder):
    stints, overlong_keys = reference_read_files(
        to_file_rows(load_delivered_files(folder))
    )
    assert collect_row_counts(
        deliveries.ingest_telemetry_files(spark, folder)
    ) == Counter(stints)
    assert collect_row_counts(
        deliveries.quarantined_telemetry_records(spark, folder).drop("overlong_record")
    ) == Counter(overlong_keys)


def test_normalized_headers_match_reference(spark, folder):
    expected = []
    for file_id, text in to_file_rows(load_delivered_files(folder)):
        header = (parse_csv_records(text) or [[]])[0]
        names = [snake_name(field) for field in header]
        for index, name in enumerate(names):
            action = (
                "drop"
                if re.fullmatch(r"\d+(_x|_y)?", name)
                else "merge" if name in names[:index] else "keep"
            )
            expected.append(
                (file_id, index + 1, header[index], name, to_pascal_case(name), action)
            )
    assert collect_row_counts(
        deliveries.normalize_file_headers(spark, folder)
    ) == Counter(expected)


def test_streaming_upserts_keep_latest_record_per_stint(spark, folder):
    files = load_delivered_files(folder)
    received_at_by_file = {file["file_id"]: file["received_at"] for file in files}
    latest_records = {}
    for (
        file_id,
        _,
        season,
        _,
        race_key,
        driver_name,
        stint,
        compound,
        stint_length,
        pit_lap,
        *_,
    ) in reference_read_files(to_file_rows(files))[0]:
        latest_records[season, race_key, driver_name, stint] = (
            compound,
            stint_length,
            pit_lap,
            file_id,
            received_at_by_file[file_id],
        )
    expected = Counter(
        key + values for key, values in latest_records.items() if None not in key
    )
    assert (
        collect_row_counts(feeds.stream_telemetry_file_upserts(spark, folder))
        == expected
    )


def test_ingest_handles_empty_and_malformed_files(table, tmp_path):
    # Synthetic input files, deliberately malformed.
    long_note = "soft, " + 'a "b"\n' * 20_000
    files = [
        (1, None),
        (2, ""),
        (3, "\ufeff\r\nSeason,Driver\r\n"),
        (
            4,
            '\ufeff"Driver",Stint,stint\n\n"Vel,\r\n""A""",NA,3.0\nBo\nCy,1,2,extra\n 5" rim,1d,2\n""',
        ),
        (5, 'Tyre Compound\n"' + long_note.replace('"', '""') + '"\n'),
    ]
    stints_df, quarantined_df = ingest.run_ingest(table(FILES_SCHEMA, files), tmp_path)
    assert quarantined_df.collect() == [(4, 3, "Cy,1,2,extra")]
    assert collect_row_counts(
        stints_df.select(
            "file_id", "record_no", "driver_name", "stint", "tire_compound"
        )
    ) == Counter(
        [
            (4, 1, 'Vel,\r\n"A"', 3, None),
            (4, 2, "Bo", None, None),
            (4, 4, ' 5" rim', None, None),
            (4, 5, None, None, None),
            (5, 1, None, None, long_note),
        ]
    )


@given(
    records=st.lists(
        st.lists(st.text(' ,"\n\ra1.é', max_size=5), min_size=1, max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_any_correctly_quoted_file_matches_reference(table, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["Driver", "Race Name", "Stint", "driver"], *records])
    files = [(1, buffer.getvalue())]
    parsed_df = ingest.parse_files(table(FILES_SCHEMA, files)).filter(
        "overlong_record IS NULL"
    )
    assert collect_row_counts(
        parsed_df.select("file_id", "record_no", *ingest.STINT_COLUMNS)
    ) == Counter(reference_read_files(files)[0])
