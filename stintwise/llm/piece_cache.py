"""A fixed-size, array-backed cache of token ids for short text pieces, with batched lookups."""

import numpy as np

from stintwise.llm.batches import Ragged, lengths_to_offsets

# A key is the piece's zero-padded bytes, with its length in the last byte. Pieces too long to fit are rare.
_KEY_BYTES = 24
_MAX_IDS = 8
_KEY_MASKS = (np.tri(_KEY_BYTES, k=-1, dtype=np.uint8) * np.uint8(0xFF)).view("<u8")
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def build_cache_keys(pieces: Ragged) -> np.ndarray:
    """Encode each piece losslessly as a fixed-width key. Oversized pieces get the all-zero key, which always misses."""
    lengths = np.where(pieces.lengths < _KEY_BYTES, pieces.lengths, 0)
    padded = np.concatenate([pieces.values, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(pieces.values) + 1, f"V{_KEY_BYTES}", padded, strides=1)
    keys = windows[pieces.offsets[:-1]].view("<u8").reshape(
        -1, _KEY_BYTES // 8
    ) & _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


class PieceCache:
    """A direct-mapped cache: each key hashes to one slot, and a new entry evicts the existing one."""

    def __init__(self, id_type: np.dtype, slot_bits: int):
        self._shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros((1 << slot_bits, _KEY_BYTES // 8), "<u8")
        self._ids = np.zeros((1 << slot_bits, _MAX_IDS), id_type)
        self._counts = np.zeros(1 << slot_bits, np.uint8)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ keys >> np.uint64(29)) @ _HASH_MULTIPLIERS >> self._shift).view(
            np.int64
        )

    def get(self, keys: np.ndarray) -> Ragged:
        """Return the token ids for each key, with an empty row for each cache miss."""
        slots = self._slots(keys)
        match0, match1, match2 = (self._keys.take(slots, axis=0) == keys).T
        counts = self._counts.take(slots) * (match0 & match1 & match2)
        offsets = lengths_to_offsets(counts)
        flat_indices = np.repeat(slots * _MAX_IDS - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        return Ragged(self._ids.take(flat_indices), offsets)

    def put(self, keys: np.ndarray, ids: Ragged) -> None:
        """Cache the token ids for each key, skipping entries that do not fit in a slot."""
        cacheable = np.flatnonzero(keys.any(axis=1) & (ids.lengths <= _MAX_IDS))
        slots, first_for_slot = np.unique(
            self._slots(keys[cacheable]), return_index=True
        )
        new_ids = ids.take(cacheable[first_for_slot])
        padded = np.zeros((len(slots), _MAX_IDS), self._ids.dtype)
        padded[np.arange(_MAX_IDS) < new_ids.lengths[:, None]] = new_ids.values
        self._keys[slots], self._ids[slots], self._counts[slots] = (
            keys[cacheable[first_for_slot]],
            padded,
            new_ids.lengths,
        )
