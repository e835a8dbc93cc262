"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import codecs
import os
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from feedmend.llm.arrays import binary_array, find_equal_runs, lengths_to_offsets
from feedmend.llm.piece_memory import PieceCache
from feedmend.llm.words import utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Operators output ids as bytes in this layout, which both numpy and Spark's checksums can read directly.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_PIECES = 2_000_000
_LONGEST_REMEMBERED_BYTES = 48
_PIECES_PER_STRING = 64
_STRINGS_PER_CALL = 16

# The characters that represent bytes 0 to 255 in a byte-level vocabulary.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# The byte-level regex never splits a match: these are Latin, Greek or Cyrillic letters in any recent Unicode version.
_ONE_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u045f]+$"


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the contents of a tokenizer file, defaulting to the one in ``$TOKENIZER_DIR``."""
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_file.read_text("utf-8"))


@lru_cache(maxsize=1)
def get_encoder(definition: str, escape_special: bool) -> "Encoder":
    """Return this worker's encoder, which is reused so that its piece cache persists across tasks."""
    return Encoder(definition, escape_special)


class Encoder:
    """Encodes texts without adding special tokens. With ``escape_special``, any in the input are treated as plain text.

    A byte-level BPE tokenizer never merges across its pre-tokenizer's split points. For these tokenizers, texts are
    split at a subset of those points and each distinct piece is encoded once. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str, escape_special: bool = False):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = escape_special
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = (
            [] if escape_special else [token.content for token in added_tokens]
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_limit, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._piecewise = _is_plain_byte_level(self._tokenizer)
        self._memory = PieceCache()
        # If the NUL byte is not part of any merge, it can delimit words in a string passed directly to the model.
        can_delimit_words = (
            self._piecewise and sum(_ALPHABET[0] in token for token in vocabulary) == 1
        )
        model = self._tokenizer.model
        self._bare_model = (
            Tokenizer(model) if can_delimit_words and not model.ignore_merges else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the texts' offsets into them."""
        # Encode texts that contain a special token whole, since splitting into pieces would break the token.
        needs_whole_text = np.full(len(texts), not self._piecewise)
        for special_token in self._special if self._piecewise else ():
            needs_whole_text |= pc.match_substring_regex(
                texts, re.escape(special_token)
            ).to_numpy(zero_copy_only=False)
        ids = [np.empty(0, ID_TYPE)]
        lengths = [np.empty(0, np.int64)]
        for start, count in zip(*find_equal_runs(needs_whole_text)):
            run_ids, offsets = (
                self._encode_whole
                if needs_whole_text[start]
                else self._encode_by_pieces
            )(texts.slice(start, count))
            ids.append(run_ids)
            lengths.append(np.diff(offsets))
        offsets = lengths_to_offsets(np.concatenate(lengths))
        return np.insert(np.concatenate(ids), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _run_tokenizer(self._tokenizer, texts.to_pylist(), is_pretokenized=False)

    def _encode_by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = utf8_buffers(texts)
        split_mask = _safe_split_mask(data)
        split_mask[byte_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        pieces = binary_array(split_offsets, data).dictionary_encode()
        cached = self._memory.recall(pieces.dictionary)
        cache_misses = pieces.dictionary.filter(cached.is_null())
        encoded = self._encode_new(cache_misses)
        is_cacheable = pc.less_equal(
            pc.binary_length(cache_misses), _LONGEST_REMEMBERED_BYTES
        )
        self._memory.add(
            cache_misses.filter(is_cacheable),
            encoded.filter(is_cacheable),
            _REMEMBERED_PIECES,
        )
        id_bytes, piece_offsets = utf8_buffers(
            pc.replace_with_mask(cached, cached.is_null(), encoded).take(pieces.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            piece_offsets[np.searchsorted(split_offsets, byte_offsets)]
            // ID_TYPE.itemsize,
        )

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as bytes."""
        if self._bare_model is None:
            return self._encode_pieces(*utf8_buffers(pieces))
        is_word = pc.match_substring_regex(pieces.cast(pa.string()), _ONE_WORD)
        encoded = pa.nulls(len(pieces), pa.binary())
        for mask, encode in (
            (is_word, self._encode_words),
            (pc.invert(is_word), self._encode_pieces),
        ):
            encoded = pc.replace_with_mask(
                encoded, mask, encode(*utf8_buffers(pieces.filter(mask)))
            )
        return encoded

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode single-word pieces without pre-tokenization, which costs nearly as much as the BPE merges."""
        bounds = offsets + np.arange(len(offsets))
        byte_level_text, _ = codecs.charmap_decode(
            np.insert(data, offsets[1:], 0).tobytes(), "strict", _ALPHABET
        )
        strings = [
            byte_level_text[start:end]
            for start, end in pairwise([*bounds[:-1:_PIECES_PER_STRING], bounds[-1]])
        ]
        ids = _ids_of(self._bare_model, strings)
        return self._by_piece(
            ids[ids != self._bare_model.token_to_id(_ALPHABET[0])], offsets
        )

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode arbitrary pieces, concatenating them where the pre-tokenizer is guaranteed to split them again."""
        is_string_boundary = ~_safe_split_mask(data)[offsets]
        is_string_boundary[::_PIECES_PER_STRING] = True
        strings = (
            binary_array(offsets[is_string_boundary], data)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        return self._by_piece(_ids_of(self._tokenizer, strings), offsets)

    def _by_piece(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Split concatenated token ids by piece, using the byte length of each token."""
        return binary_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _ids_of(tokenizer: Tokenizer, strings: list[str]) -> np.ndarray:
    """Encode each string independently, in batched calls, and return the concatenated token ids."""
    batches = [
        strings[start : start + _STRINGS_PER_CALL]
        for start in range(0, len(strings), _STRINGS_PER_CALL)
    ]
    return _run_tokenizer(tokenizer, batches, is_pretokenized=True)[0]


def _run_tokenizer(
    tokenizer: Tokenizer, inputs: list, is_pretokenized: bool
) -> tuple[np.ndarray, np.ndarray]:
    id_arrays = [np.empty(0, ID_TYPE)]
    for item in inputs:
        (encoding,) = tokenizer.encode_batch_fast(
            [item], is_pretokenized, add_special_tokens=False
        )
        id_arrays.append(np.array(encoding.ids, ID_TYPE))
    return np.concatenate(id_arrays), np.cumsum(list(map(len, id_arrays)))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether this is a BPE tokenizer that preserves the input bytes and uses the standard byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of interior offsets where the byte-level regex splits regardless of the wider context.

    A split is guaranteed between an ASCII letter and a following ASCII non-letter, and before a space or line feed that
    follows a known non-whitespace character (visible ASCII, or a two-byte character from U+00C0 onwards). It is also
    guaranteed after such a line feed if another known non-whitespace character follows.
    """
    is_letter = (data | 32) - np.uint8(97) < 26
    is_visible = data - np.uint8(33) < 94
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
    next_bytes = data[1:]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (is_letter[:-1] > is_letter[1:]) & (
        next_bytes < 128
    ) | is_visible[:-1] & ((next_bytes == 32) | (next_bytes == 10))
    starts_visible_char = is_visible[2:] | (data[2:] - np.uint8(0xC3) <= 0xDF - 0xC3)
    split_mask[2:-1] |= is_visible[:-2] & (data[1:-1] == 10) & starts_visible_char
    return split_mask
