"""Vectorised word hashing over Arrow batches of text.

Texts stay in Arrow's byte buffers: words are found and hashed with numpy
over a whole batch at once, so no Python string is made per word.  A word is
a run of bytes outside ``0x20`` and ``0x09``-``0x0D``; A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed in one numpy step; bounds the memory of a task, not the length of a text.
STEP_BYTES = 1 << 19

_RNG = np.random.default_rng(20240601)
_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
#: Bytes of letters, digits and everything outside ASCII: words without their punctuation.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    h ^= h >> np.uint64(29)
    h *= _MIX
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the ``n + 1`` bounds of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and bounds[-1] else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def word_hashes(raw: np.ndarray, bounds: np.ndarray, step: int = STEP_BYTES, letters: np.ndarray = _WORD) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, and the ``n + 1`` word bounds of the rows; ``letters`` says which bytes form words."""
    hashes, firsts, at = [], [], 0
    while at < len(raw):
        end = min(len(raw), at + step)
        while end < len(raw) and letters[raw[end - 1]]:  # cut behind a word
            behind = np.flatnonzero(~letters[raw[end:end + step]])
            end = end + int(behind[0]) + 1 if len(behind) else min(len(raw), end + step)
        part = raw[at:end]
        word = letters[part]
        new_row = np.zeros(len(part) + 1, bool)
        inside = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end, "right")] - at
        new_row[inside] = True
        before, after = np.empty_like(word), np.empty_like(word)
        before[0], before[1:] = False, word[:-1]
        after[-1], after[:-1] = False, word[1:]
        starts = np.flatnonzero(word & (~before | new_row[:-1]))
        ends = np.flatnonzero(word & (~after | new_row[1:])) + 1
        up, down = _power_tables(max(len(part) + 1, step))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * up[:len(part)], out=total[1:])
        hashes.append(mix((total[ends] - total[starts]) * down[starts]))
        firsts.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), bounds)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position on (positions whose words run out are left out)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out, have, power, size = None, 0, words, 1
    while True:
        if n & size:
            out = power if out is None else mix(out[:len(words) - have - size + 1] * np.uint64(3) + power[have:have + len(words) - have - size + 1])
            have += size
        if have == n:
            return out[:len(words) - n + 1]
        power = mix(power[:-size] * np.uint64(5) + power[size:])
        size *= 2


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row that each word (or other item) belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingle_runs(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n``-word shingles of each row in text order, repeats included, and their bounds.

    A row with fewer words has its whole sequence as one shingle; a row without words has none.
    """
    counts = np.diff(bounds)
    grams, rows = ngrams(words, n), row_of(bounds)
    whole = rows[:len(grams)] == rows[n - 1:] if len(grams) else np.zeros(0, bool)
    grams, owner = grams[whole], rows[:len(grams)][whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        extra = np.array([ngrams(words[bounds[i]:bounds[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i]) for i in short], np.uint64)
        grams, owner = np.concatenate([grams, extra]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        grams, owner = grams[order], owner[order]
    return grams, np.searchsorted(owner, np.arange(len(counts) + 1))


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingle_runs``, but each row's distinct shingles, ascending."""
    grams, starts = shingle_runs(words, bounds, n)
    parts = [np.unique(grams[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    return (np.concatenate(parts) if parts else grams), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``most`` bytes of text each; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    _, bounds = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
