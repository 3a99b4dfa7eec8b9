"""Vectorised views of text columns inside Arrow batches.

Tasks that hash words or bytes work on the UTF-8 buffer of a whole batch with
numpy instead of on one Python string at a time.  Work arrays are built for at
most ``PIECE`` bytes at once, so a very long document costs no more memory
than its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 18

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(_U)  # one code per byte value
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, PIECE + 4096)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, _U)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """c with c[j] - c[i] identifying data[i:j] up to its position i."""
    up, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, _U)
    np.cumsum(np.take(_BYTE_CODES, data, mode="wrap") * up[:-1], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) below a prefix_hash array."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def row_groups(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges [i, j) of at most ``most`` bytes, one row at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, j
        i = j


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, for each row, the offset of its first word.

    ``is_word`` tells for each of the 256 byte values whether it belongs to a
    word; A-Z count as a-z.  A word never reaches from one row into the next.
    """
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    fold, word = fold.tobytes(), is_word.tobytes()
    hashes, begins = [], []
    at, n = 0, len(data)
    cuts = offsets[1:-1]
    while at < n:
        end = min(n, at + PIECE)
        while end < n:  # a piece ends where no word runs on
            back = np.flatnonzero(~is_word[data[max(at, end - 65536):end]])
            if len(back):
                end = max(at, end - 65536) + int(back[-1]) + 1
                break
            end = min(n, end + PIECE)
        part = data[at:end].tobytes().translate(fold)
        inside = np.frombuffer(part.translate(word), bool)
        part = np.frombuffer(part, np.uint8)
        edge = np.zeros(len(part) + 1, bool)
        edge[0] = edge[-1] = True
        here = cuts[np.searchsorted(cuts, at):np.searchsorted(cuts, end, "right")] - at
        edge[here] = True
        first = inside & edge[:-1]
        first[1:] |= inside[1:] & ~inside[:-1]
        last = inside & edge[1:]
        last[:-1] |= inside[:-1] & ~inside[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(span_hashes(prefix_hash(part), starts, ends))
        begins.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where all words start and end and, for each row, the number of its first word.

    ``is_word`` tells for each of the 256 byte values whether it belongs to a
    word.  A word never reaches from one row into the next.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.take(is_word, data)
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ascending spans [start, end) of ``data`` that don't overlap."""
    out, i = np.zeros(len(starts), _U), 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + PIECE, "right")))
        sums = prefix_hash(data[base:int(ends[j - 1])])
        out[i:j] = span_hashes(sums, starts[i:j] - base, ends[i:j] - base)
        i = j
    return out


def sequence_hash(codes: np.ndarray) -> np.ndarray:
    """As prefix_hash, for a sequence of 64-bit codes such as hashes of words."""
    up, _ = powers(len(codes) + 1)
    out = np.zeros(len(codes) + 1, _U)
    np.cumsum(codes * up[:-1], out=out[1:])
    return out


_PLACES = np.random.RandomState(17).randint(1, 1 << 62, 64).astype(_U) * _U(2) + _U(1)


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive words, from the hashes of the words."""
    n = max(0, len(words) - length + 1)
    total = np.full(n, length, _U)
    for i in range(length if n else 0):
        total += words[i:n + i] * _PLACES[i]
    return mix(total)
