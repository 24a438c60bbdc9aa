"""Word-level encoding cache for byte-level tokenizers that pre-tokenize with ``SPLIT_PATTERN``."""

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtide.llm.batches import from_byte_buffers, to_python_list, to_byte_buffers

# Pre-tokenization regex that GPT-2 and related tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

MAX_CACHED_WORDS = 500_000
MAX_CACHED_BYTES = 64
# Each call scans the whole cache, so pass about this much text per call to amortize the cost.
ENCODE_BATCH_SIZE = 2 << 20


def tokenizer_file(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class WordCache:
    """Encodes texts word by word, caching the token ids of the most frequently used words.

    ``encode_words`` maps UTF-8 words to their token ids, packed as ``ID_TYPE``. When the cache exceeds ``capacity``
    words, the least frequently used are evicted until it is half full.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        data, text_offsets = to_byte_buffers(texts)
        boundaries = _word_offsets(data, text_offsets)
        dict_encoded = from_byte_buffers(data, boundaries).dictionary_encode()
        packed_ids, word_offsets = to_byte_buffers(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            packed_ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct ``words``, encoding any cache misses."""
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[hits]] = hits
        self._uses[hits] += 1

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(
                    self._encode_words(to_python_list(new_words)), pa.large_binary()
                ),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.concatenate(
            [self._uses, pc.binary_length(new_words).to_numpy() <= MAX_CACHED_BYTES]
        )
        packed_ids = self._ids.take(cache_indices)
        self._forget()
        return packed_ids

    def _forget(self) -> None:
        retained = np.flatnonzero(self._uses)
        if len(retained) > self._capacity:
            retained = retained[
                np.argsort(-self._uses[retained], kind="stable")[: self._capacity // 2]
            ]
            self._uses /= 2
        if len(retained) < len(self._uses):
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that are ``SPLIT_PATTERN`` match boundaries regardless of the surrounding text.

    It is safe to split before a space or line feed that follows a known non-whitespace character (visible
    ASCII, or U+00C0 to U+07FF), and before a comma or period that follows an ASCII letter.
    """
    prev, curr = data[:-1], data[1:]
    after_non_space = (prev > 0x20) & (prev < 0x7F)
    after_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_non_space & (
        (curr == ord(" ")) | (curr == ord("\n"))
    ) | after_letter & ((curr == ord(",")) | (curr == ord(".")))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
