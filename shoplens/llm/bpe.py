"""Byte-pair merging of many words at once, on ragged numpy arrays.

The symbols of all words lie in one array, with the number of the word beside each. In
every step each word looks up the ranks of its neighbouring pairs and applies the lowest
one, wherever it occurs in the word, at the same time as all other words do theirs.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import regex

# The split pattern of the byte-level vocabularies, with letters, numbers and white
# space as Unicode classes.
LETTER, NUMBER, WHITE = r"\p{L}", r"\p{N}", r"\p{White_Space}"
PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
SPLIT = PATTERN.format(LETTER, NUMBER, WHITE)
NO_PAIR = np.iinfo(np.int64).max


def splitter() -> Callable[[str], list[str]]:
    """A function that cuts a text into words by SPLIT.

    The standard library's matcher takes about half the time of ``regex``, but needs the
    Unicode classes written out as ranges, and is fast only with those below U+10000. Texts
    with characters beyond, such as emoji, are cut by ``regex``.
    """
    characters = "".join(map(chr, range(0x10000)))
    ranges = ["".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{kind}+", characters)) for kind in (LETTER, NUMBER, WHITE)]
    quick, whole = re.compile(PATTERN.format(*ranges)).findall, regex.compile(SPLIT).findall
    beyond = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: whole(text) if beyond(text) else quick(text)


def _byte_letters() -> dict[str, int]:
    """The printable stand-ins that vocabulary files write for bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """A vocabulary's merge rules: ``ids`` by token bytes, and ranked pairs of ids."""

    def __init__(self, ids: dict[bytes, int], pairs: list[tuple[int, int, int]]):
        """``pairs``: left id, right id, merged id, the most preferred first."""
        self.ids = ids
        self.first = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        left, right, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.width = max(ids.values()) + 1
        keys = left * self.width + right
        # An open hash table: numpy looks up all pairs of a step together.
        self.size = 1 << int(np.ceil(np.log2(len(keys) * 4)))
        self.keys = np.full(self.size, -1, dtype=np.int64)
        self.ranks = np.full(self.size, NO_PAIR, dtype=np.int64)
        rest, at = np.arange(len(keys)), self._slot(keys)
        while len(rest):
            free = self.keys[at] == -1
            _, winner = np.unique(np.where(free, at, -1 - np.arange(len(at))), return_index=True)
            winner = winner[free[winner]]
            self.keys[at[winner]], self.ranks[at[winner]] = keys[rest[winner]], rest[winner]
            left_over = np.ones(len(rest), dtype=bool)
            left_over[winner] = False
            rest, at = rest[left_over], (at[left_over] + 1) % self.size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % self.size

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR where there is no rule."""
        keys = left * self.width + right
        at = self._slot(keys)
        found = self.keys[at]
        ranks = np.where(found == keys, self.ranks[at], NO_PAIR)
        on = np.flatnonzero((found != keys) & (found != -1))
        while len(on):
            at[on] = (at[on] + 1) % self.size
            found = self.keys[at[on]]
            hit = found == keys[on]
            ranks[on[hit]] = self.ranks[at[on[hit]]]
            on = on[~hit & (found != -1)]
        return ranks

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(symbols))  # keeps the order of symbols when finished words leave
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.full(len(symbols), NO_PAIR)
            same = np.flatnonzero(owner[1:] == owner[:-1])
            rank[same] = self.rank(symbols[same], symbols[same + 1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            spans = np.diff(np.r_[starts, len(owner)])
            best = np.repeat(np.minimum.reduceat(rank, starts), spans)
            still = best != NO_PAIR
            if not still.all():
                done.append((place[~still], symbols[~still], owner[~still]))
                rank, best, symbols, owner, place = (x[still] for x in (rank, best, symbols, owner, place))
            hit = np.flatnonzero(rank == best)
            # In a run such as "aaaa" the hits overlap: every other one counts, from the left.
            if len(hit):
                fresh = np.r_[True, np.diff(hit) != 1]
                run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
                hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
                symbols[hit] = self.merged[rank[hit]]
                left = np.ones(len(symbols), dtype=bool)
                left[hit + 1] = False
                symbols, owner, place = symbols[left], owner[left], place[left]
        if not done:
            return np.zeros(0, np.int64), sizes * 0
        place, symbols, owner = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(place, kind="stable")], np.bincount(owner, minlength=len(words))


def from_json(content: str) -> tuple[Merges, list[str]]:
    """Merges and special strings of a byte-level ``tokenizers`` file."""
    spec = json.loads(content)
    letters = _byte_letters()
    raw = lambda token: bytes(letters[c] for c in token)
    ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
    rules = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    pairs = [(ids[raw(a)], ids[raw(b)], ids[raw(a + b)]) for a, b in rules]
    return Merges(ids, pairs), [t["content"] for t in spec["added_tokens"]]


def from_ranks(lines: list[bytes]) -> Merges:
    """Merges of a rank file: every token of two bytes or more is the merge of some pair.

    A token merges from any split into two other tokens, and its rank is its priority.
    """
    ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    splits = lambda t, i: ((ids[t[:k]], ids[t[k:]], i) for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids)
    return Merges(ids, list(chain.from_iterable(splits(t, i) for t, i in sorted(ids.items(), key=lambda x: x[1]))))
