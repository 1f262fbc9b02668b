"""Detect secrets in documents, using regexes for known formats and a randomness model for other keys.

The scan is a single projection of column expressions, so it needs no shuffle or Python worker.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.common import evaluate_once
from stintwise.llm.corpus import text_or_empty
from stintwise.llm.markov import RandomnessModel


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret.

    Matches are leftmost and non-overlapping, and are accepted if capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def accepts(self, match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, self.pattern, self.group))
            >= self.min_length
        )


# Credential assignments, cloud access key ids and long hexadecimal strings.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums in O(n log n) by stride doubling. Appending one element at a time would be O(n^2)."""
    strides = F.transform(
        F.sequence(F.lit(0), F.floor(F.log2(count))),
        lambda power: F.pow(2, power).cast("int"),
    )
    return F.aggregate(
        strides,
        values,
        lambda sums, stride: F.transform(
            sums, lambda total, index: total + F.zeroifnull(F.get(sums, index - stride))
        ),
    )


def _find_match_spans(
    text: Column,
    rank: int,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of matches that satisfy ``predicate``. Offsets are derived from cumulative match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rank": F.lit(rank),
            "kind": F.lit(kind),
            "end": end,
        }
        return F.when(
            predicate(match),
            F.struct(*[value.alias(name) for name, value in fields.items()]),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(
                matches, _prefix_sums(offset_deltas, F.size(matches)), build_span
            )
        )
        return F.when(F.exists(matches, predicate), spans).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: tuple[SecretPattern, ...] = KNOWN_SECRET_PATTERNS,
    min_length: int = 16,
    min_evidence: float = 10.0,
) -> DataFrame:
    """Scan each row's full text and return ``doc_id`` and ``spans``, each with a ``kind``, ``start`` and exclusive ``end``.

    Offsets are 0-based and count code points. In addition to matches of ``patterns``, a run of at least ``min_length``
    key characters is reported as kind ``random`` if the model's log-likelihood ratio is at least ``min_evidence``. Spans
    of different kinds may overlap. They are sorted by start, then in ``patterns`` order, with ``random`` last.

    Null text is treated as empty and has no spans. Null and duplicate ids pass through, and other columns are ignored.
    """
    detectors = [(spec.pattern, spec.kind, spec.accepts) for spec in patterns]
    key_pattern = rf"[A-Za-z0-9+/_-]{{{min_length},}}"
    detectors.append(
        (
            key_pattern,
            RANDOM_KIND,
            lambda token: model.log_likelihood_ratio(token) >= min_evidence,
        )
    )
    matches = F.sort_array(
        F.concat(
            *[
                _find_match_spans(text_or_empty(), rank, *detector)
                for rank, detector in enumerate(detectors)
            ]
        )
    )
    spans = F.transform(
        matches,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return docs.select("doc_id", spans.alias("spans"))
