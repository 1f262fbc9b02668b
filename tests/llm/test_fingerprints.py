import itertools
import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from stintwise.llm import fingerprints
from stintwise.llm.fingerprints import (
    MAX_DIFFERENCE,
    fingerprint_distance,
    fingerprint,
    likeness,
)
from tests.llm.samples import EDGE_CASE_ROWS, generate_text

PAIRS_SCHEMA = "one string, other string"


def digest_plainly(text):
    """Compute the digest one byte triplet at a time as a reference implementation."""
    data = (text or "").encode()
    mult_a, mult_b, mult_c, salt, mixer = fingerprints._MULTIPLIERS.tolist()
    padded, counts = bytes(4) + data, [0] * 256
    for position, byte in enumerate(data):
        for triplet_index, (byte_a, byte_b) in enumerate(
            itertools.combinations(padded[position : position + 4], 2), 1
        ):
            counts[
                (
                    (byte * mult_c + triplet_index * salt + byte_a * mult_a)
                    ^ byte_b * mult_b
                )
                * mixer
                % 2**32
                >> 24
            ] += 1
    q1, q2, q3 = (sorted(counts)[rank] for rank in (63, 127, 191))
    levels = "".join(
        str((count > q1) + (count > q2) + (count > q3)) for count in counts
    )
    ratios = [16 * quartile // (q3 + 1) for quartile in (q1, q2)]
    header = zlib.crc32(data) % 256, int(math.log(len(data) + 1, 1.1)), *ratios
    return "{:02x}{:02x}{:x}{:x}{:0128x}".format(*header, int(levels, 4))


def difference_plainly(one, other):
    def compute_field_diff(start, end):
        return abs(int(one[start:end], 16) - int(other[start:end], 16))

    def decode_levels(digest):
        return [int(digest[6:], 16) >> shift & 3 for shift in range(0, 512, 2)]

    diffs_and_weights = [
        (compute_field_diff(2, 4), 4),
        (compute_field_diff(4, 5), 12),
        (compute_field_diff(5, 6), 12),
    ]
    header_distance = (compute_field_diff(0, 2) > 0) + sum(
        diff if diff <= 1 else (diff - 1) * weight for diff, weight in diffs_and_weights
    )
    return min(
        header_distance
        + sum(
            (0, 1, 2, 6)[abs(a - b)]
            for a, b in zip(decode_levels(one), decode_levels(other))
        ),
        MAX_DIFFERENCE,
    )


def test_bucket_counts_include_six_triplets_per_byte(monkeypatch):
    monkeypatch.setattr(fingerprints, "_STRIP_BYTES", 7)
    data = "Grüße aus dem Test, 中文".encode()
    mult_a, mult_b, mult_c, salt, mixer = fingerprints._MULTIPLIERS.tolist()
    expected = [0] * 256
    for position, byte in enumerate(data):
        for triplet_index, (byte_a, byte_b) in enumerate(
            itertools.combinations((bytes(4) + data)[position : position + 4], 2), 1
        ):
            expected[
                (
                    (byte * mult_c + triplet_index * salt + byte_a * mult_a)
                    ^ byte_b * mult_b
                )
                * mixer
                % 2**32
                >> 24
            ] += 1
    assert (
        fingerprints._compute_bucket_counts(np.frombuffer(data, np.uint8)).tolist()
        == expected
    )


def test_distinct_texts_have_distinct_digests(odd_docs):
    digests = odd_docs.select("text", fingerprint(F.col("text"))).collect()
    assert len(digests) == len(EDGE_CASE_ROWS)
    assert all(re.fullmatch("[0-9a-f]{134}", digest) for _, digest in digests)
    pairs = {(text or "", digest) for text, digest in digests}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert odd_docs.limit(0).select(fingerprint(F.col("text"))).collect() == []


def test_capped_distance_matches_reference(table):
    rng = random.Random(0)
    digests = ["0" * 134, "f" * 134, *[rng.randbytes(67).hex() for _ in range(8)]]
    digests += [
        digests[2][:split_index] + digests[3][split_index:]
        for split_index in (3, 6, 70, 133)
    ]
    pairs = list(itertools.product(digests, repeat=2))
    distances = (
        table(PAIRS_SCHEMA, [*pairs, (None, digests[0])])
        .select(fingerprint_distance(F.col("one"), F.col("other")))
        .collect()
    )
    assert [value for (value,) in distances] == [
        *itertools.starmap(difference_plainly, pairs),
        None,
    ]


def test_similarity_decreases_as_more_text_is_replaced(table):
    prefix_lengths = (0, 30, 375, 1500)
    texts = [
        (generate_text(seed, 300)[:1500], generate_text(seed + 100, 300)[:1500])
        for seed in range(20)
    ]
    pairs = [
        (text, replacement[:length] + text[length:])
        for text, replacement in texts
        for length in prefix_lengths
    ]
    digests_df = table(PAIRS_SCHEMA, pairs).select(
        *[fingerprint(F.col(name)).alias(name) for name in ("one", "other")]
    )
    scores = np.reshape(
        digests_df.select(likeness(F.col("one"), F.col("other"))).collect(),
        (-1, len(prefix_lengths)),
    )
    assert (
        (scores[:, 0] == 1).all()
        and (np.diff(scores) < 0).all()
        and (scores >= 0).all()
    )


def test_digests_match_reference(evaluate):
    texts = [text for _, text in EDGE_CASE_ROWS]
    assert evaluate(lambda name: fingerprint(F.col(name)), texts) == list(
        map(digest_plainly, texts)
    )
