import unicodedata
from functools import partial
from itertools import product

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintwise.functions import headers, racing, text

WHITESPACE_TEXTS = st.lists(
    st.text(text.WHITE_SPACE + "ab!~é\x00\x7f", max_size=12), min_size=60, max_size=60
)


def test_fold_accents_matches_nfkd_normalisation(evaluate):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    blocks = [
        "".join(characters[start : start + 512])
        for start in range(0, len(characters), 512)
    ]
    expected = [
        "".join(filter(str.isascii, unicodedata.normalize("NFKD", block)))
        for block in blocks
    ]
    assert evaluate(text.fold_accents, blocks) == expected


def test_each_latin_character_folds_to_ascii_per_nfkd(evaluate):
    names = [f" a{chr(code)} b{chr(code)}" for code in range(0x400)]
    folded = [
        "".join(filter(str.isascii, unicodedata.normalize("NFKD", name)))
        for name in names
    ]
    assert evaluate(text.fold_accents, names) == folded
    assert evaluate(text.plain_text, names) == [
        " ".join(name.split()) for name in folded
    ]


def test_race_title_fast_path_applies_only_to_formatted_titles(evaluate, monkeypatch):
    names = list(
        map(
            "".join,
            product(
                ["GP", "Gp", "Usa", "UK", "Prix", "A", "x", " ", "-", "_", "2"],
                repeat=3,
            ),
        )
    )
    # A leading tab disables the fast path without changing any word.
    slow_path_titles = evaluate(racing.race_title, [f"\t{name}" for name in names])
    assert [
        f"\t{title}" for title in evaluate(racing.race_title, names)
    ] == slow_path_titles

    monkeypatch.setattr(text, "title_case", lambda _: F.lit("recased"))
    formatted_titles = ["Upper-Eskar Grand Prix", "USA GP 2"]
    assert evaluate(racing.race_title, [*formatted_titles, "Usa GP"]) == [
        *formatted_titles,
        "recased",
    ]


def test_fold_accents_examples(evaluate):
    names = ["Vélmarque", "Ve\u0301lmarque", "Søren", "ﬁn", "ヴェロカ", "", None]
    assert evaluate(text.fold_accents, names) == [
        "Velmarque",
        "Velmarque",
        "Sren",
        "fin",
        "",
        "",
        None,
    ]


@given(texts=WHITESPACE_TEXTS)
def test_collapse_spaces_and_strip_handle_unicode_whitespace(evaluate, texts):
    assert evaluate(text.collapse_spaces, texts) == [
        " ".join(value.split()) for value in texts
    ]
    assert evaluate(text.strip, texts) == [value.strip() for value in texts]


def test_match_key_ignores_case_whitespace_and_accents(evaluate):
    assert set(
        evaluate(text.match_key, ["Zoé Ka", " ZOE\u0301\tKA\u00a0", "zoe  ka"])
    ) == {"zoe ka"}


def test_race_key_abbreviates_before_collapsing_spaces(evaluate):
    names = ["São Vel Grand Prix ", "Grand  Prix", "Grand\u00a0Prix", None]
    assert evaluate(racing.race_key, names) == [
        "são vel gp",
        "grand prix",
        "grand prix",
        None,
    ]
    assert evaluate(racing.folded_race_key, names) == [
        "sao vel gp",
        "grand prix",
        "gp",
        None,
    ]


def test_title_case_matches_str_title(evaluate):
    texts = [
        "d'or 25TH",
        "street/semi-street",
        "  two  blanks ",
        "test_set",
        "ÉCOLE éVA",
        "Βελτάρης",
        "",
        None,
    ]
    assert evaluate(text.title_case, texts) == [
        value and value.title() for value in texts
    ]


def test_titles_keep_acronyms(evaluate):
    names = ["usa gp", "ukmeria uk gp", "gp_2 gp2", "1-stop", None]
    assert evaluate(racing.race_title, names) == [
        "USA GP",
        "Ukmeria UK GP",
        "Gp_2 Gp2",
        "1-Stop",
        None,
    ]
    assert evaluate(racing.display_label, names) == [
        "USA GP",
        "UKmeria UK GP",
        "GP_2 GP2",
        "1-Stop",
        None,
    ]
    assert evaluate(partial(text.title_with_fixups, acronyms=["FIA"]), ["fia gp"]) == [
        "FIA Gp"
    ]


def test_full_name_skips_empty_parts(table):
    names_df = table(
        "a string, b string",
        [(" Ana\t", "de  Vel"), (None, "Vel"), ("\u00a0", ""), (None, None)],
    )
    assert [
        name for (name,) in names_df.select(text.full_name("a", "b")).collect()
    ] == ["Ana de  Vel", "Vel", None, None]


def test_concat_parts_skips_nulls(table):
    parts_df = table("a bigint, b bigint, c bigint", [(20, 12, 28), (20, 40, None)])
    assert [
        joined
        for (joined,) in parts_df.select(text.concat_parts("a", "b", "c")).collect()
    ] == ["20/12/28", "20/40"]


def test_canonical_compound_uses_first_matching_rule(evaluate):
    expected = {
        "HYPERSOFT": "Soft",
        "SÖFT": "Soft",
        " c4 ": "Soft",
        "medium-hard": "Medium",
        "H": "Hard",
        "wet/inter": "Intermediate",
        "Blue  band": "Wet",
        "c6": "C6",
        "TEST_SET": "Test_Set",
        "": "",
        None: None,
        "x" * 50_000 + " hard": "Hard",
    }
    assert evaluate(racing.canonical_compound, list(expected)) == list(
        expected.values()
    )


def test_track_type_uses_first_matching_keyword(evaluate):
    expected = {
        "Tafalar MARINA\u00a0 Bayfold": "Street/Semi-Street",
        "Zandvoorten Spandrel Park": "High-Degradation",
        "Spark Ring": "Power-Sensitive",
        "Autódromo José Carlos Pace": "Technical/Traction-Limited",
        "Test Oval": "Other",
        "": "Other",
        None: "Unknown",
    }
    assert evaluate(racing.track_type, list(expected)) == list(expected.values())


def test_strategy_labels(evaluate):
    labels = evaluate(racing.strategy_type, [0, 1, 3, 4, -1, None], "bigint")
    assert labels == ["NoStop", "1-stop", "3-stop", "3+-stop", "3+-stop", "3+-stop"]


def test_python_and_spark_header_normalisation_agree(evaluate):
    expected = {
        " Tyre / Compound ": ("tire_compound", "TireCompound"),
        "Humidity_%": ("humidity_pct", "HumidityPct"),
        "Total\u00a0Pit Stops": ("total_pitstops", "TotalPitStops"),
        "Wind_Speed_KMH": ("wind_speed_kmh", "WindSpeedKMH"),
        "_odd__one/": ("_odd__one_", "OddOne"),
        "7_y": ("7_y", "7Y"),
        "": ("", ""),
    }
    python_results = [
        (name, headers.to_pascal_case(name))
        for name in map(headers.snake_name, expected)
    ]
    spark_results = evaluate(
        lambda header: F.struct(
            headers.snake_name_of(header),
            headers.to_pascal_case_column(headers.snake_name_of(header)),
        ),
        list(expected),
    )
    assert python_results == spark_results == list(expected.values())
