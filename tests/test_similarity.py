import random
from collections import Counter

from stintwise.jobs import relinking
from stintwise.operators import similarity
from stintwise.operators.joins import join_many_to_many
from stintwise.operators.similarity import find_closest_matches
from stintwise.sources import schemas
from tests.helpers import collect_row_counts

NAMES_SCHEMA = "season int, race string, driver string, id int"


def edit_distance(one, other):
    prev_row = range(len(other) + 1)
    for i, char in enumerate(one, 1):
        row = [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
        prev_row = row
    return prev_row[-1]


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "|", "é"])
            + text[position + rng.randrange(2) :]
        )
    return text


def test_closest_matches_agree_with_brute_force(table):
    rng = random.Random(0)

    def generate_name():
        return "".join(rng.choices("abc |😀", k=rng.choice([0, 1, 3, 6, 12, 18])))

    candidates = [(i % 2, generate_name(), generate_name(), i) for i in range(200)]
    candidates += [(*row[:3], -row[3]) for row in candidates[:20]]
    queries = [
        (season, *[apply_random_edits(rng, text, rng.randrange(4)) for text in texts])
        for season, *texts, _ in candidates
    ]
    expected = set()
    for query in queries:
        distances = [
            (sum(map(edit_distance, query[1:], row[1:3])), row[3])
            for row in candidates
            if row[0] == query[0]
        ]
        min_distance, best_id = min(distances)
        if min_distance <= 4:
            expected.add(
                (
                    *query,
                    min_distance,
                    sum(distance == min_distance for distance, _ in distances),
                    (best_id,),
                )
            )

    rows_with_nulls = [(None, "a", "a"), (0, None, "a")]
    queries_df, candidates_df = (
        table(NAMES_SCHEMA, rows + rows_with_nulls) for rows in (queries, candidates)
    )
    matches_df = find_closest_matches(
        queries_df, candidates_df, ["season"], ["race", "driver"], 4
    )
    assert {row[3] for row in expected} == {0, 1, 2, 3, 4} and len(expected) < len(
        set(queries)
    )
    assert collect_row_counts(matches_df) == Counter(expected)


def test_skewed_driver_name_generates_few_candidate_pairs(spark, monkeypatch):
    def join_spy(*args):
        pairs_df = join_many_to_many(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    pair_counts = []
    monkeypatch.setattr(similarity, "join_many_to_many", join_spy)
    candidates_df = spark.range(9000).selectExpr(
        "id",
        "left(md5(string(id DIV 3)), 12) || ' gp' AS race",
        "IF(id % 3 = 0, 'ana velorath', hex(hash(id))) AS driver",
    )
    queries_df = candidates_df.filter("id % 3 = 0").selectExpr(
        "race", "'ana v?lorath' AS driver"
    )
    matches_df = find_closest_matches(
        queries_df, candidates_df, [], ["race", "driver"], 4
    )
    assert collect_row_counts(matches_df.select("distance", "n_best")) == {(1, 1): 3000}
    assert sum(pair_counts) < 10 * 3000


def test_fuzzy_matching_corrects_misspelled_names_and_reports_unmatched(table):
    # Synthetic driver names: correct, unaccented, corrupted, ambiguous between two drivers, unknown, and missing.
    driver_names = ["Ana Vél", "ANA  VEL", "Ana V?l", "Bo Kor", "Nobody Atall", "李"]
    telemetry_rows = [(2021, "ESKAR GP", name) for name in driver_names] + [
        (2022, "Eskar GP", "Ana Vél"),
        (2021, None, "Ana"),
    ]
    driver_rows = [
        (1, "Ana", "Vél"),
        (2, "Bo", "Kar"),
        (3, "Bo", "Kir"),
        (4, "Al"),
        (5,),
    ]
    sources = {
        "telemetry": table(
            "season bigint, race_name string, driver_name string", telemetry_rows
        ),
        "races": table(schemas.RACES.schema, [(1, 2021, "Eskar Grand Prix")]),
        "drivers": table(schemas.DRIVERS.schema, driver_rows),
        "race_results": table(
            schemas.RACE_RESULTS.schema,
            [(result_id, 1, result_id % 5 + 1) for result_id in range(10)],
        ),
    }
    matches_df = relinking.fuzzy_match_names(sources)
    assert collect_row_counts(matches_df.drop("race_name")) == Counter(
        [
            (2021, "ANA  VEL", 1, 1, 0, 1),
            (2021, "Ana V?l", 1, 1, 1, 1),
            (2021, "Bo Kor", None, None, 1, 2),
            (2021, "Nobody Atall", None, None, None, 0),
            (2021, "李", None, None, None, 0),
            (2022, "Ana Vél", None, None, None, 0),
        ]
    )
    telemetry_rows[1:3] = [(2021, "Eskar Grand Prix", "Ana Vél")] * 2
    assert collect_row_counts(
        relinking.correct_telemetry_names(sources, matches_df)
    ) == Counter(telemetry_rows)
