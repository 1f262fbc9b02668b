"""Byte-level BPE encoding on executors, with a cache to avoid re-encoding repeated pieces of text.

BPE never merges across pre-tokens. A text can therefore be split at any position that is a pre-token boundary regardless
of the wider context, and its ids are the concatenated ids of the pieces. Most pieces are words the worker has cached.
"""

import json
import os
import string
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stintwise.llm.batches import Ragged, lengths_to_offsets
from stintwise.llm.piece_cache import PieceCache, build_cache_keys

_PIECES_PER_CALL = 64


@dataclass(frozen=True)
class Vocabulary:
    """A serialised ``tokenizers`` tokenizer, broadcast to executors so that they do not need access to the file."""

    definition: str
    n_ids: int
    specials_as_text: bool = False

    @classmethod
    def from_file(cls, path: str, specials_as_text: bool = False) -> "Vocabulary":
        """Load a byte-level BPE tokenizer with GPT-2 pre-tokenisation. Other types are unsafe to split and are rejected.

        With ``specials_as_text``, special token strings in a document are encoded as ordinary text.
        """
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(config.get(name) for name in ("normalizer", "truncation", "padding"))
            or any(
                token[name]
                for token in config["added_tokens"]
                for name in ("lstrip", "rstrip", "single_word")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = chain(
            config["model"]["vocab"].values(),
            (token["id"] for token in config["added_tokens"]),
        )
        return cls(definition, max(ids) + 1, specials_as_text)


def _encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class PieceEncoder:
    """Batch encoder whose output exactly matches the underlying tokenizer. Its cache uses about 40 bytes per slot."""

    def __init__(self, vocabulary: Vocabulary, cache_slot_bits: int = 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self._cache = PieceCache(
            np.min_scalar_type(vocabulary.n_ids - 1), cache_slot_bits
        )

        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(vocabulary.n_ids, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

        # A pre-token ends where whitespace begins, and where punctuation follows a letter or digit.
        whitespace = list(string.whitespace.encode())
        alphanumerics = list((string.ascii_letters + string.digits).encode())
        is_boundary = np.zeros((256, 256), bool)
        is_boundary[0x21:, whitespace] = True
        is_boundary[np.ix_(alphanumerics, list(string.punctuation.encode()))] = True
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            content = token.content.encode()
            self._token_bytes[token_id] = len(content)
            is_boundary[list(content[:-1]), list(content[1:])] = False
        self._ends_between = is_boundary.ravel()

        # Non-ASCII whitespace, identified by its last two UTF-8 bytes, can share a pre-token with following whitespace.
        unicode_spaces = [
            char.encode()
            for char in map(chr, range(0x80, 0x3001))
            if char.isspace() or char == "\u180e"
        ]
        self._is_wide_blank = np.zeros(1 << 16, bool)
        self._is_wide_blank[
            [int.from_bytes(space[-2:]) for space in unicode_spaces]
        ] = True

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed pre-token boundaries over byte offsets 0 through ``len(data)``."""
        pairs = _encode_byte_pairs(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_between[pairs]
        multibyte_indices = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80))
        is_boundary[multibyte_indices + 2] = ~self._is_wide_blank[
            pairs[multibyte_indices]
        ]
        return is_boundary

    def cut(self, texts: Ragged) -> Ragged:
        """Split the texts into a flat sequence of pieces. Each boundary depends only on the two adjacent characters."""
        is_boundary = self._safe_cuts(texts.values)
        is_boundary[texts.offsets] = True
        return Ragged(texts.values, np.flatnonzero(is_boundary))

    def encode_pieces(self, pieces: Ragged) -> Ragged:
        """Return the token ids of each piece."""
        keys = build_cache_keys(pieces)
        cached_ids = self._cache.get(keys)
        lengths = cached_ids.lengths
        is_miss = lengths == 0
        miss_indices = np.flatnonzero(is_miss)
        dict_encoded = pieces.take(miss_indices).to_binary().dictionary_encode()
        distinct_pieces = Ragged.from_bytes(dict_encoded.dictionary)
        distinct_ids = self._run_tokenizer(distinct_pieces)
        self._cache.put(build_cache_keys(distinct_pieces), distinct_ids)

        uncached_ids = distinct_ids.take(dict_encoded.indices.to_numpy())
        lengths[miss_indices] = uncached_ids.lengths
        is_uncached_token = np.repeat(is_miss, lengths)
        ids = np.empty(len(is_uncached_token), cached_ids.values.dtype)
        ids[is_uncached_token], ids[~is_uncached_token] = (
            uncached_ids.values,
            cached_ids.values,
        )
        return Ragged(ids, lengths_to_offsets(lengths))

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each full text, given as UTF-8 bytes. No special tokens are added."""
        pieces = self.cut(texts)
        ids = self.encode_pieces(pieces)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(pieces.offsets, texts.offsets)]
        )

    def _run_tokenizer(self, pieces: Ragged) -> Ragged:
        """Tokenise pieces, concatenated at safe boundaries to halve the cost, then split the ids by byte length."""
        is_group_boundary = ~self._safe_cuts(pieces.values)[pieces.offsets]
        is_group_boundary[::_PIECES_PER_CALL] = True
        data = pieces.values.tobytes()
        strings = [
            data[start:end].decode()
            for start, end in pairwise(pieces.offsets[is_group_boundary].tolist())
        ]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), pieces.offsets),
        )


EncoderProvider = Callable[[], PieceEncoder]


def make_encoder_provider(
    spark: SparkSession, vocabulary: Vocabulary
) -> EncoderProvider:
    """Return a function that lazily creates one encoder per worker, so that its cache is reused across tasks.

    The encoder is stored in the worker's copy of a broadcast variable, which is retained while its tasks use it. This
    is only an optimisation: a new worker starts with an empty cache and produces the same ids.
    """
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": astuple(vocabulary)})

    def get_encoder() -> PieceEncoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = PieceEncoder(
                Vocabulary(*worker_state["vocabulary"])
            )
        return worker_state["encoder"]

    return get_encoder
