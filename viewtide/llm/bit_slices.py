"""A bit-sliced index over integer vectors (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

Slice ``b`` of an attribute is a bitmap that holds bit ``b`` of every row's value in two's complement.
Arrays store the slices on their first axis and the 64-bit bitmap words on their last, so one
machine instruction processes 64 rows, and one NumPy call processes many queries.
"""

import numpy as np

_QUERY_BATCH_SIZE = 128


def find_top_k_rows(
    vectors: np.ndarray, queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query indices, row indices and scores of each query's top ``k`` inner products.

    ``candidates`` holds a bitmap of eligible rows for each query. Ties are broken by lowest row index.
    """
    score_bound = (
        np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(queries, axis=1).max()
    )
    bit_width = int(score_bound * (1 + 1e-9) + 1).bit_length() + 1
    if (
        bit_width > 64
        and (
            pack_bitmaps(np.abs(queries.astype(float) @ vectors.T) >= 2.0**63)
            & candidates
        ).any()
    ):
        raise OverflowError(
            "an inner product of these vectors does not fit 64 bits; use a smaller scale"
        )
    score_slices = _inner_products(vectors, queries, min(bit_width, 64))
    selected = _top_k_bitmap(score_slices, candidates, k)
    query_idx, word_idx = np.nonzero(selected)
    entry_idx, bit_idx = np.nonzero(
        (selected[query_idx, word_idx, None] >> np.arange(64, dtype=np.uint64)) & 1
    )
    query_idx = query_idx[entry_idx]
    word_idx = word_idx[entry_idx]
    score_bits = (
        (score_slices[:, query_idx, word_idx] >> bit_idx.astype(np.uint64)) & 1
    ).astype(np.int64)
    score_bits[-1] *= -1
    return (
        query_idx,
        64 * word_idx + bit_idx,
        (score_bits << np.arange(len(score_slices))[:, None]).sum(0),
    )


def pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(
        np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)])
    ).view("<u8")


def _inner_products(
    vectors: np.ndarray, queries: np.ndarray, bit_width: int
) -> np.ndarray:
    """Compute bit-sliced scores for each query. Sums wrap around, so only the final score must fit ``bit_width``."""
    score_slices = np.zeros(
        (bit_width, len(queries), -(-len(vectors) // 64)), np.uint64
    )
    for values, weights in zip(vectors.T, queries.T):
        unique_weights, weight_idx = np.unique(weights, return_inverse=True)
        products = _multiply_by_weights(values, unique_weights, bit_width)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            _add_in_place(score_slices[:, batch], products, weight_idx[batch])
    return score_slices


def _multiply_by_weights(
    values: np.ndarray, weights: np.ndarray, bit_width: int
) -> np.ndarray:
    """Multiply one attribute by each weight using shift-and-add, returning bit-sliced products."""
    shifts = np.arange(bit_width)[:, None]
    signed_slices = np.stack(
        [
            pack_bitmaps(((sign * values >> shifts) & 1).astype(bool))
            for sign in (1, -1)
        ],
        1,
    )
    addends = np.concatenate([np.zeros_like(signed_slices[:, :1]), signed_slices], 1)
    products = np.zeros((bit_width, len(weights), signed_slices.shape[2]), np.uint64)
    for shift in range(min(int(np.abs(weights).max()).bit_length(), bit_width)):
        _add_in_place(
            products[shift:],
            addends,
            ((np.abs(weights) >> shift) & 1) * (1 + (weights < 0)),
        )
    return products


def _add_in_place(sums: np.ndarray, addends: np.ndarray, indices: np.ndarray) -> None:
    """Add ``addends[:, indices]`` to ``sums`` in place using a ripple-carry adder on bitmaps."""
    carry = np.zeros_like(sums[0])
    for sum_slice, addend_slice in zip(sums, addends):
        addend = addend_slice.take(indices, 0)
        generated_carry = sum_slice & addend
        addend ^= sum_slice
        np.bitwise_xor(addend, carry, out=sum_slice)
        carry &= addend
        carry |= generated_carry


def _top_k_bitmap(
    score_slices: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return a bitmap of the top ``k`` rows for each query.

    Scans the slices from the sign bit down. Tied rows that rank higher on the current bit are all selected if they
    fit within ``k``; otherwise only they remain tied. Any remaining slots go to the tied rows with the lowest indices.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for higher in (~score_slices[-1], *score_slices[-2::-1]):
        tentative = selected | (tied & higher)
        within_k = np.bitwise_count(tentative).sum(1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        tied = tied & np.where(within_k, ~higher, higher)

    n_remaining = k - np.bitwise_count(selected).sum(1).astype(np.int64)
    while len(pending := np.flatnonzero((n_remaining > 0) & tied.any(1))):
        word_idx = (tied[pending] != 0).argmax(1)
        lowest_bit = tied[pending, word_idx] & -tied[pending, word_idx]
        selected[pending, word_idx] |= lowest_bit
        tied[pending, word_idx] ^= lowest_bit
        n_remaining -= 1
    return selected
