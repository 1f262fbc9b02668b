"""Text normalization and join keys. Nulls propagate unless noted otherwise."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.functions.common import (
    ColumnOrName,
    any_of,
    as_column,
    evaluate_once,
    nested_literal,
)

# Unicode whitespace and the four ASCII separators, as a string and as a regex character class.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# Matches a run of whitespace, except a single space before a visible character. Checking for visible ASCII
# first and skipping single spaces halves the cost on typical text.
_IRREGULAR_SPACE = (
    f"[^!-~](?<=[{WHITE_SPACE_CLASS}])(?!(?<= )[!-~])[{WHITE_SPACE_CLASS}]*+"
)

# Unicode blocks for European Latin letters and combining diacritical marks.
_LATIN_BLOCKS = (range(0x180), range(0x300, 0x370))


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Strip the text and collapse each internal run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_SPACE, " "))


@cache
def _build_ascii_mappings() -> tuple[dict[str, str], dict[str, str]]:
    """Map characters to the ASCII part of their NFKD form, as separate single- and multi-character mappings."""
    decomposable = filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000)))
    ascii_forms = {
        char: "".join(filter(str.isascii, unicodedata.normalize("NFKD", char)))
        for char in decomposable
    }
    return (
        {char: form for char, form in ascii_forms.items() if len(form) == 1},
        {char: form for char, form in ascii_forms.items() if len(form) > 1},
    )


def _fold_if_latin(text: Column) -> tuple[Column, Column]:
    """Return the condition and result of the fast path for Latin text that needs no multi-character replacements."""
    single_char_map, multi_char_map = _build_ascii_mappings()
    latin_chars = [
        chr(code_point)
        for block in _LATIN_BLOCKS
        for code_point in block
        if code_point >= 0x80
    ]
    block_ranges = "".join(
        rf"\u{block[0]:04x}-\u{block[-1]:04x}" for block in _LATIN_BLOCKS
    )
    is_latin = text.rlike(
        rf"^[{block_ranges}&&[^{''.join(filter(multi_char_map.__contains__, latin_chars))}]]*\z"
    )
    # Sort unmapped characters last: ``translate`` deletes those beyond the end of the replacement string.
    latin_chars.sort(key=lambda char: char not in single_char_map)
    return is_latin, F.translate(
        text,
        "".join(latin_chars),
        "".join(single_char_map.get(char, "") for char in latin_chars),
    )


def fold_accents(text: ColumnOrName) -> Column:
    """Apply NFKD and drop non-ASCII characters: 'é' becomes 'e', 'ﬁ' becomes 'fi', 'ø' is removed.

    Spark has no Unicode normalization, so one-to-one replacements use ``translate`` and the few
    multi-character ones use a map lookup. ASCII text skips both, and most Latin text skips the lookup.
    """
    single_char_map, multi_char_map = _build_ascii_mappings()
    multi_char_lookup = nested_literal(multi_char_map, "map<string, string>")
    translated = F.translate(
        text, "".join(single_char_map), "".join(single_char_map.values())
    )
    segments = F.transform(
        F.regexp_extract_all(translated, F.lit(r"\p{ASCII}+|\P{ASCII}"), 0),
        lambda segment: F.when(F.ascii(segment) < 0x80, segment).otherwise(
            F.try_element_at(multi_char_lookup, segment)
        ),
    )
    ascii_fast_path = F.when(F.octet_length(text) == F.length(text), as_column(text))
    return ascii_fast_path.when(*_fold_if_latin(as_column(text))).otherwise(
        F.array_join(segments, "")
    )


def plain_text(text: ColumnOrName) -> Column:
    """Normalize text by folding accents to ASCII and collapsing whitespace."""
    text = as_column(text)
    is_clean_ascii = text.rlike(r"^[ -~]*\z") & ~text.contains("  ")
    return F.when(is_clean_ascii, F.trim(text)).otherwise(
        collapse_spaces(fold_accents(text))
    )


def match_key(text: ColumnOrName) -> Column:
    """Build a join key that ignores case, extra whitespace and accents."""
    return F.lower(plain_text(text))


def upper_code(text: ColumnOrName) -> Column:
    """Normalize a short code and convert it to uppercase."""
    return F.upper(plain_text(text))


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def build_abbreviated_key(
    text: ColumnOrName, abbreviations: Mapping[str, str], fold: bool = False
) -> Column:
    """Lowercase, abbreviate, then collapse whitespace. Irregularly spaced phrases are therefore not abbreviated."""
    return collapse_spaces(
        replace_all(F.lower(fold_accents(text) if fold else text), abbreviations)
    )


def title_case(text: ColumnOrName) -> Column:
    """Convert each run of letters to title case: "d'or 25TH" becomes "D'Or 25Th".

    ``initcap`` only starts a word after a space, so a temporary space is inserted before each run.
    """
    padded = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(padded), r" (?=\p{L})", "")


def title_case_with_acronyms(text: ColumnOrName, acronyms: Sequence[str]) -> Column:
    """Convert to title case, uppercasing acronyms that appear as whole words.

    ``initcap`` is slow, so it is skipped for ASCII text that is already in this format.
    """

    def restore_acronyms(title_cased: Column) -> Column:
        restored = title_cased
        for acronym in acronyms:
            restored = F.regexp_replace(
                restored, rf"\b{re.escape(acronym.title())}\b", acronym
            )
        return F.when(
            any_of(title_cased.contains(acronym.title()) for acronym in acronyms),
            restored,
        ).otherwise(title_cased)

    title_cased = evaluate_once(title_case(text), restore_acronyms)
    if not all(re.fullmatch("[A-Z]+", acronym) for acronym in acronyms):
        return title_cased
    word_pattern = (
        "".join(rf"(?!{acronym.title()}(?![a-z]))" for acronym in acronyms)
        + "[A-Z][a-z]*+(?![A-Z])"
    )
    token_pattern = "|".join(
        [r"[ -@\[-`{-~]", word_pattern, *(rf"\b{acronym}\b" for acronym in acronyms)]
    )
    return F.when(
        as_column(text).rlike(rf"^(?:{token_pattern})*+\z"), as_column(text)
    ).otherwise(title_cased)


def title_with_fixups(text: ColumnOrName, acronyms: Sequence[str]) -> Column:
    """Convert to title case, uppercasing acronyms even when they are a prefix of a longer word."""
    return replace_all(
        title_case(text), {acronym.title(): acronym for acronym in acronyms}
    )


def full_name(*parts: ColumnOrName) -> Column:
    """Concatenate the stripped parts with a space, skipping null and empty ones; null if none remain."""
    empty_string = F.lit("")
    return F.nullif(
        F.concat_ws(" ", *[F.nullif(strip(part), empty_string) for part in parts]),
        empty_string,
    )


def concat_parts(*parts: ColumnOrName, separator: str = "/") -> Column:
    """Concatenate values of any type into a delimited string such as '20/12/28', skipping nulls."""
    return F.concat_ws(separator, *[as_column(part).cast("string") for part in parts])
