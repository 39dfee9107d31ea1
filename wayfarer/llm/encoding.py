"""Fast exact encoding of whole texts with a tokenizer file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space of any kind, and the separators of Unicode.
_ANY_SPACE = r"\s\x0b\x1c-\x1f\x85\pZ"
# Texts are split at single spaces.  Spaces beside other white space stay within a piece,
# under this sign.
_INNER = "\x1e"
_START = "\x1f"  # stands before the first word of a text, which has no space before it
# Control characters that only some patterns count as white space, and both signs.
_CONTROLS = "[\x1c-\x1f]"
# Marks that end a word are tokens of their own when a letter stands before them.
_MARKS = ".,!?;:#*$%&"
# Characters of text that are split at once.
_TEXT_AT_ONCE = 6_000_000
# Words of letters alone that the tokenizer gets as one text.
_WORDS_AT_ONCE = 1000


def _keep_inner_spaces(texts: pa.Array) -> pa.Array:
    """Put a sign for every space that has white space beside it."""
    texts = pc.replace_substring_regex(texts, f" ([{_ANY_SPACE}])", f"{_INNER}\\1")
    for _ in range(2):  # neighbours of a match are met the second time
        texts = pc.replace_substring_regex(texts, f"([{_ANY_SPACE}]) ", f"\\1{_INNER}")
    return texts


class TextEncoder:
    """Encodes texts word by word and remembers the ids of the words seen.

    The split patterns of the tokenizers let no token reach from a letter, digit
    or sign into the space after it, so a text's ids are those of its words, each
    with the space before it.  Words repeat, so most need no call of the
    tokenizer.  White space that stands together stays with the words around it.
    Memory is bounded by `max_words`, after which the memory starts anew.
    """

    def __init__(self, path: str, max_words: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.seen: dict[str, bytes] = {}

    def _call(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 20_000):
            part = texts[start : start + 20_000]
            for found in self.tokenizer.encode_batch_fast(part, add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    def _call_joined(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words of letters, each with a space before it.

        They are encoded many at a time, which takes half as long.  Each is one piece to
        the tokenizer; where it sees more pieces, the words are encoded singly.
        """
        groups = [words[at : at + _WORDS_AT_ONCE] for at in range(0, len(words), _WORDS_AT_ONCE)]
        for at in range(0, len(groups), 20):
            part = groups[at : at + 20]
            joined = ["".join(group) for group in part]
            for group, found in zip(part, self.tokenizer.encode_batch(joined, add_special_tokens=False)):
                starts = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1)) * 4
                if len(starts) != len(group):
                    yield from self._call(group)
                    continue
                ids = array("I", found.ids).tobytes()
                bounds = [*starts.tolist(), len(ids)]
                yield from (ids[a:b] for a, b in zip(bounds, bounds[1:]))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, each a text without its leading space."""
        parts, letters, plain = [], {}, {}
        for word in words:
            text = word[1:] if word.startswith(_START) else f" {word}"
            core = text.rstrip(_MARKS)
            if len(core) == len(text) or not core or not (core[-1].isascii() and core[-1].isalpha()):
                core = text
            marks = text[len(core) :]
            parts.append((core, marks))
            if core[0:1] == " " and core[1:].isalpha():
                letters[core] = None
            else:
                plain[core] = None
            if marks:
                plain[marks] = None
        ids = dict(zip(letters, self._call_joined(list(letters))))
        ids.update(zip(plain, self._call([text.replace(_INNER, " ") for text in plain])))
        self.seen.update((word, ids[core] + ids[marks] if marks else ids[core]) for word, (core, marks) in zip(words, parts))

    def _encode_split(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.seen) > self.max_words:
            self.seen.clear()
        start, none = pa.scalar(_START, texts.type), pa.scalar("", texts.type)
        split = pc.split_pattern(pc.binary_join_element_wise(start, texts, none), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in words if word not in self.seen])
        known = list(map(self.seen.__getitem__, words))
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(lengths) - lengths
        places = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[places])])
        shift = np.repeat(starts[places] - ends[:-1], lengths[places])
        shift += np.arange(ends[-1])
        ids = np.frombuffer(b"".join(known), "<u4")[shift]
        bounds = ends[np.asarray(split.offsets) - split.offsets[0].as_py()]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for null."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // _TEXT_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            part = texts[start:end]
            odd = pc.match_substring_regex(part, _CONTROLS)
            uneven = pc.match_substring_regex(part, f"[{_ANY_SPACE}]{{2}}")
            if pc.any(uneven).as_py():
                part = pc.if_else(pc.and_not(uneven, odd), _keep_inner_spaces(part), part)
            split = iter(self._encode_split(part.filter(pc.invert(odd))))
            whole = self._call(part.filter(odd).to_pylist())
            for alone in odd.to_pylist():
                yield np.frombuffer(next(whole), "<u4") if alone else next(split)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a worker process, shared by its tasks."""
    return TextEncoder(path)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
