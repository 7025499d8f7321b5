"""Batch encoding of texts into token ids with the ``tokenizers`` library."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quadrille.kernels.ragged import flags, counts_to_offsets
from quadrille.llm.arrays import lookup_indices
from quadrille.llm.texts import NOT_SPACE, Texts, Words

_MAX_CACHED_PIECES = 1 << 19
_PIECES_PER_CALL = 64
# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Encodes texts into token ids without adding special tokens, truncating or padding.

    A byte-level tokenizer never merges a word with the whitespace after it, so texts are split
    there and each distinct piece is encoded only once. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = _splits_before_space(json.loads(tokenizer_json))
        self.pieces = pa.array([], pa.large_binary())
        self.piece_ids = self._encode(self.pieces)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        if not self.by_piece:
            ids = self._encode(texts.to_arrow())
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        pieces = _pieces(texts)
        vocabulary, piece_indices = pieces.encoded()
        ids = self._recall(vocabulary).take(piece_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[pieces.bounds]

    def _recall(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct pieces, caching new pieces until the cache is full."""
        input_indices = lookup_indices(pieces, self.pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.pieces) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [self.piece_ids, self._encode_pieces(Texts.of(uncached))]
        )
        if len(self.pieces) < _MAX_CACHED_PIECES:
            self.pieces, self.piece_ids = pa.concat_arrays([self.pieces, uncached]), ids
        return ids.take(cache_indices)

    def _encode_pieces(self, pieces: Texts) -> pa.LargeListArray:
        """Encode pieces that meet at a split point together, then split the ids by byte length."""
        is_chunk_start = ~_split_point_mask(pieces)[pieces.bounds]
        is_chunk_start[::_PIECES_PER_CALL] = True
        ids = self._encode(
            Texts(pieces.data, pieces.bounds[is_chunk_start]).to_arrow()
        ).values
        offsets = counts_to_offsets(self.token_bytes[ids.to_numpy()])
        if offsets[-1] != len(pieces.data):
            return self._encode(pieces.to_arrow())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(offsets, pieces.bounds), ids
        )

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token of a byte-level tokenizer, indexed by token id."""
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def _encode(self, texts: pa.Array) -> pa.LargeListArray:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )


def _splits_before_space(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and config.get("normalizer") is None
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", ())
        )
    )


def _split_point_mask(texts: Texts) -> np.ndarray:
    """Return, per byte offset (end included), whether ASCII whitespace follows non-whitespace."""
    non_space = texts.marked(NOT_SPACE)
    split_points = np.flatnonzero(non_space[:-1] & ~non_space[1:]) + 1
    after_multibyte = split_points[texts.data[split_points - 1] > 0x7F]
    mask = flags(len(non_space) + 1, split_points)
    mask[
        after_multibyte[np.isin(texts.data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    return mask


def _pieces(texts: Texts) -> Words:
    is_boundary = _split_point_mask(texts)
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        texts,
        boundaries[:-1],
        boundaries[1:],
        np.searchsorted(boundaries, texts.bounds),
    )
