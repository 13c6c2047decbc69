"""Cached batch encoding that gives the same ids as ``tokenizers`` at a fraction of the cost of encoding each text."""

import json
import os
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from landfall.llm.arrays import (
    to_binary_column,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
)
from landfall.llm.words import is_whitespace

_MEMO_BYTES = 32 << 20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# The byte-level pre-tokenization regex, and the bytes that map to themselves in byte-level vocabularies.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Characters of three or more bytes fall back to ``tokenizers``: the libraries may use different Unicode versions.
_FIRST_THREE_BYTE_LEAD = 0xE0
# Words longer than this also fall back, because the regex may overflow the stack in ``tiktoken``.
_MAX_PLAIN_BYTES = 1000
_SEPARATOR = chr(0xFFFF)
_SEPARATOR_ID = (1 << 32) - 1


class Encoder:
    """A tokenizer that encodes each distinct word once and stores the result in a size-bounded cache.

    A byte-level tokenizer never merges a word with its trailing whitespace, so a text can be split there
    without changing its token ids. Other tokenizers receive whole texts. Cache misses are encoded with
    ``tiktoken`` when the vocabulary guarantees identical ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content for token in added_tokens]
        self._word_by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.rstrip or any(map(str.isspace, token.content))
                for token in added_tokens
            )
        )
        self._words = pa.array([], pa.large_binary())
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary column without adding special tokens; return the token ids and each text's offset."""
        data, text_offsets = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._word_by_word:
            is_boundary[2:-1] = is_whitespace(data[2:]) & (data[1:-1] > ord(" "))
            for byte in _WIDE_SPACE_BYTES:
                is_boundary[2:-1] &= data[:-2] != byte
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_column(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        starts = self._offsets[cache_indices]
        word_indices = words.indices.to_numpy()
        counts = (self._offsets[cache_indices + 1] - starts).take(word_indices)
        ids = self._ids.take(concat_ranges(starts.take(word_indices), counts))
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding | None:
        return _build_tiktoken_encoding(self._tokenizer) if self._word_by_word else None

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any that are missing."""
        if self._words.nbytes + self._offsets.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._offsets = self._words[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        use_tiktoken = self._is_plain(words.take(misses))
        for group, encode in (
            (misses[use_tiktoken], self._merge),
            (misses[~use_tiktoken], self._tokenize),
        ):
            if len(group):
                ids, counts = encode(words.take(group))
                cache_indices[group] = len(self._words) + np.arange(len(group))
                self._words = pa.concat_arrays([self._words, words.take(group)])
                self._offsets = np.append(
                    self._offsets, self._offsets[-1] + np.cumsum(counts)
                )
                self._ids = np.append(self._ids, ids)
        return cache_indices

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_binary(words)
        use_tiktoken = (np.diff(offsets) <= _MAX_PLAIN_BYTES) & (
            self._merger is not None
        )
        use_tiktoken &= np.maximum.reduceat(data, offsets[:-1]) < _FIRST_THREE_BYTE_LEAD
        for token in self._added:
            use_tiktoken &= ~pc.match_substring(words, token).to_numpy(
                zero_copy_only=False
            )
        return use_tiktoken

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        empty = pa.scalar(b"", words.type)
        separator = pa.scalar(_SEPARATOR.encode(), words.type)
        text = flatten_binary(pc.binary_join_element_wise(words, empty, separator))[
            0
        ].tobytes()
        ids = self._merger.encode_to_numpy(
            text.decode(errors="replace"), allowed_special="all"
        )
        return (
            ids[ids != _SEPARATOR_ID],
            np.diff(np.flatnonzero(ids == _SEPARATOR_ID), prepend=-1) - 1,
        )

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for start in range(0, len(words), 512):
            batch = [
                word.decode(errors="replace")
                for word in words.slice(start, 512).to_pylist()
            ]
            encoded += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )


@cache
def shared_encoder(definition: str) -> Encoder:
    """Return a per-process encoder so its cache is reused across tasks. Spark provides the parallelism."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _build_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert the vocabulary to a ``tiktoken`` encoding, or return None if identical ids are not guaranteed.

    ``tiktoken`` merges the adjacent pair that yields the lowest id, whereas ``tokenizers`` follows its merge list.
    The two agree if ids increase along that list and every token encodes to itself.
    """
    model = json.loads(tokenizer.to_str())["model"]
    if model["type"] != "BPE" or model["dropout"]:
        return None
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(unprintable, 256)
    )
    merged = ["".join(pair) for pair in model["merges"]]
    vocab = model["vocab"]
    tokens = [*map(chr, byte_decoder), *merged]
    if any(
        [piece.id for piece in tokenizer.model.tokenize(token)] != [vocab.get(token)]
        for token in tokens
    ):
        return None
    if any(
        vocab[token] >= vocab[next_token]
        for token, next_token in zip(merged, merged[1:])
    ):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: _SEPARATOR_ID},
    )
