"""Locality-sensitive text fingerprints: quartile digests of hashed byte triplets.

Follows Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), but uses a different hash function, so
digests are not compatible with TLSH. A digest has 134 hexadecimal digits:

- 2 for a checksum, and 2 for the logarithm of the length;
- 1 each for the first and second quartile of the bucket counts, relative to the third;
- 128 for the 256 buckets, two bits each, encoding how many quartiles the bucket's count exceeds.
"""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.llm.batches import Ragged

# Unrelated texts of equal length have a distance of about 420; distances above this cap add no information.
MAX_DIFFERENCE = 600

_N_BUCKETS = 256
_LOOK_BACK = 4
_STRIP_BYTES = 1 << 14
# Odd multipliers: three for the bytes of a triplet, one for its index in the window, and one for the final mix.
_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32
)
_LENGTH_BASE = 1.1
_HEADER_DIGITS = 6
_CHUNK_DIGITS = 8


def _compute_bucket_counts(data: np.ndarray) -> np.ndarray:
    """Count, per hash bucket, the six triplets each byte forms with two of the previous four bytes (zero-padded)."""
    padded = np.concatenate([np.zeros(_LOOK_BACK, np.uint8), data])
    offset_pairs = list(combinations(range(_LOOK_BACK), 2))
    salts = (
        np.arange(1, len(offset_pairs) + 1, dtype=np.uint32)[:, None] * _MULTIPLIERS[3]
    )
    counts = np.zeros(_N_BUCKETS, np.int64)
    for start in range(0, len(data), _STRIP_BYTES):
        first, second, third = (
            _MULTIPLIERS[:3, None] * padded[start : start + _STRIP_BYTES + _LOOK_BACK]
        )
        hashes = third[_LOOK_BACK:] + salts
        for row, (i, j) in zip(hashes, offset_pairs):
            row += first[i : i + len(row)]
            row ^= second[j : j + len(row)]
        hashes *= _MULTIPLIERS[4]
        counts += np.bincount(hashes.ravel() >> 24, minlength=_N_BUCKETS)
    return counts


def _compute_digest(data: np.ndarray) -> str:
    counts = _compute_bucket_counts(data)
    quartiles = np.sort(counts)[_N_BUCKETS // 4 - 1 : -1 : _N_BUCKETS // 4]
    levels = np.searchsorted(quartiles, counts).astype(np.uint8)
    body = levels[0::4] << 6 | levels[1::4] << 4 | levels[2::4] << 2 | levels[3::4]
    q1, q2, q3 = quartiles.tolist()
    log_length = int(math.log(len(data) + 1, _LENGTH_BASE))
    ratios = f"{16 * q1 // (q3 + 1):x}{16 * q2 // (q3 + 1):x}"
    return (
        f"{zlib.crc32(data) & 0xFF:02x}{log_length:02x}{ratios}{body.tobytes().hex()}"
    )


def fingerprint(text: Column) -> Column:
    """Return the digest of the full text's UTF-8 bytes. Any length is supported, and null is treated as empty."""

    @F.arrow_udf("string")
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_digest, Ragged.from_bytes(texts).rows()), pa.string()
        )

    return compute_digests(text)


def _parse_hex(digest: Column, start: int, n_digits: int) -> Column:
    return F.conv(F.substring(digest, start + 1, n_digits), 16, 10).cast("long")


def _bucket_distance(one: Column, other: Column) -> Column:
    """Sum the absolute differences of the two-bit levels packed in two integers, adding 3 for each difference of 3."""
    low_bit_mask = int("5" * _CHUNK_DIGITS, 16)

    def to_quartile_flags(levels: Column) -> list[Column]:
        high_bits = F.shiftright(levels, 1)
        return [high_bits.bitwiseOR(levels), high_bits, high_bits.bitwiseAND(levels)]

    q1_diff, q2_diff, q3_diff = (
        a.bitwiseXOR(b).bitwiseAND(low_bit_mask)
        for a, b in zip(to_quartile_flags(one), to_quartile_flags(other))
    )
    return (
        F.bit_count(q1_diff)
        + F.bit_count(q2_diff)
        + F.bit_count(q3_diff)
        + 3 * F.bit_count(q1_diff.bitwiseAND(q3_diff))
    )


def fingerprint_distance(one: Column, other: Column) -> Column:
    """Return the distance between two digests, from 0 to ``MAX_DIFFERENCE``, or null if either is null."""

    def field_diff(start: int, n_digits: int) -> Column:
        return F.abs(
            _parse_hex(one, start, n_digits) - _parse_hex(other, start, n_digits)
        )

    def scale_diff(diff: Column, weight: int) -> Column:
        return F.when(diff > 1, (diff - 1) * weight).otherwise(diff)

    def parse_body_chunks(digest: Column) -> Column:
        starts = range(_HEADER_DIGITS, _HEADER_DIGITS + _N_BUCKETS // 2, _CHUNK_DIGITS)
        return F.array(*[_parse_hex(digest, start, _CHUNK_DIGITS) for start in starts])

    header_distance = (
        (field_diff(0, 2) > 0).cast("long")
        + scale_diff(field_diff(2, 2), 4)
        + scale_diff(field_diff(4, 1), 12)
        + scale_diff(field_diff(5, 1), 12)
    )
    return F.aggregate(
        F.zip_with(parse_body_chunks(one), parse_body_chunks(other), _bucket_distance),
        header_distance,
        lambda acc, x: acc + x,
        lambda total: F.when(total > MAX_DIFFERENCE, MAX_DIFFERENCE).otherwise(total),
    )


def likeness(one: Column, other: Column) -> Column:
    """Return the similarity of two digests: 1 if they are equal, and 0 at a distance of ``MAX_DIFFERENCE``."""
    return 1 - fingerprint_distance(one, other) / MAX_DIFFERENCE
