"""Hashes of words and word windows, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_TEXT_AT_ONCE = 16_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHORT_TEXT = 64
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_slices(batch: pa.RecordBatch, column: str, size: int = _TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach `size` bytes, to bound what is held at once."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(sizes // size)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words as places in the list of different words, where each text's words start
    and end, and that list.  A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    split = pc.ascii_split_whitespace(trimmed)
    coded = split.flatten().dictionary_encode()
    places = coded.indices.to_numpy().astype(np.int64)
    full = places != pc.index(coded.dictionary, "").as_py()  # a text without words gives one empty word
    offsets = np.asarray(split.offsets).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(full)])[offsets - offsets[0]]
    return places[full], bounds, coded.dictionary


def _text_hashes(texts: pa.LargeStringArray) -> np.ndarray:
    """A 64-bit hash of each text, read eight bytes at a time for all texts together."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    sizes = np.diff(bounds)
    data = b"" if texts.buffers()[2] is None else memoryview(texts.buffers()[2])[: bounds[-1]]
    # A view of the eight bytes from every place on, also from the last.
    eights = np.ndarray(len(data) + 1, "<u8", b"".join([data, bytes(8)]), strides=(1,))
    hashes = sizes.astype(np.uint64) * _ODD
    left = np.flatnonzero(sizes <= _SHORT_TEXT)
    for start in range(0, _SHORT_TEXT, 8):
        left = left[sizes[left] > start]
        if not len(left):
            break
        found = eights[bounds[left] + start] & _FIRST_BYTES[np.minimum(sizes[left] - start, 8)]
        hashes[left] = _mixed(hashes[left] ^ found)
    for place in np.flatnonzero(sizes > _SHORT_TEXT):
        hashes[place] = xxhash.xxh3_64_intdigest(data[bounds[place] : bounds[place + 1]])
    return hashes


def word_hashes(texts: pa.Array, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words start and end.

    `lower` lower-cases A to Z first.  A null text has no words.
    """
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    split = pc.ascii_split_whitespace(pc.ascii_lower(trimmed) if lower else trimmed)
    words = split.flatten()
    full = pc.binary_length(words).to_numpy() > 0  # a text without words gives one empty word
    offsets = np.asarray(split.offsets).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(full)])[offsets - offsets[0]]
    return _text_hashes(words)[full], bounds


def _mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit number as another one, in which every bit depends on all of its bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` words in a row, by the place of the first."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _ODD + words[k : k + count]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def window_hashes_at(words: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Another 64-bit hash of the windows at some places, independent of `window_hashes`."""
    total = np.full(len(places), _ODD)
    for k in range(size):
        total = (total ^ words[places + k]) * np.uint64(0x94D049BB133111EB)
        total ^= total >> np.uint64(29)
    return total


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct `size`-word shingles, as sorted hashes, A to Z lower-cased.

    A text with fewer words has the whole sequence as its one shingle; without
    words its set is empty.
    """
    words, bounds = word_hashes(texts, lower=True)
    windows = window_hashes(words, size)
    sets = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= size:
            found = np.sort(windows[start : end - size + 1])
            again = found[1:] == found[:-1]
            sets.append(np.delete(found, np.flatnonzero(again)) if again.any() else found)
        elif end > start:
            whole = xxhash.xxh3_64_intdigest(words[start:end].tobytes())
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
