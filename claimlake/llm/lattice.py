"""Word probabilities summed over all ways to cut a word into vocabulary pieces.

The pieces come from a published tokenizer file. A word is its UTF-8 bytes
followed by one space, which marks its end; every byte is itself a piece, so
every word has at least one segmentation.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np

from claimlake.llm.worker_memory import remembered

VOCABULARY = "word_bpe_49k.json"
LONGEST_PIECE = 16
LONGEST_WORD = 256
BASE = np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = 20
MULTIPLIERS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def _byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all others for the
    code points from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary_pieces(tokenizer_dir: str) -> list[bytes]:
    """The vocabulary's pieces of up to 16 bytes in id order, word ends as a space."""
    with open(os.path.join(tokenizer_dir, VOCABULARY), encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    of = _byte_of_character()
    pieces = []
    for name in sorted(ids, key=ids.get):
        stem = name.removesuffix("</w>")
        if all(c in of for c in stem):
            pieces.append(bytes(of[c] for c in stem) + b" " * (stem != name))
    singles = [bytes([b]) for b in range(256)]
    return [p for p in dict.fromkeys([*pieces, *singles]) if p and len(p) <= LONGEST_PIECE]


def split_long(words: list[bytes]) -> tuple[list[bytes], np.ndarray | None]:
    """Words cut after every 256 bytes, and the word each part is from (None if none was cut)."""
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words, None
    parts = [[w[i : i + LONGEST_WORD] for i in range(0, len(w), LONGEST_WORD)] for w in words]
    return [p for ps in parts for p in ps], np.repeat(np.arange(len(words)), [len(ps) for ps in parts])


class Lattice:
    """Finds pieces in words by rolling hashes and sums over segmentations, many words at a time."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        hashes = np.zeros(self.size, np.uint64)
        for i, piece in enumerate(pieces):
            value = 0
            for byte in piece:
                value = (value * int(BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
            hashes[i] = value
        self.keys = [np.zeros(1 << SLOT_BITS, np.uint64) for _ in MULTIPLIERS]
        self.ids = [np.full(1 << SLOT_BITS, -1, np.int32) for _ in MULTIPLIERS]
        rest = np.arange(self.size, dtype=np.int32)
        for keys, ids, multiplier in zip(self.keys, self.ids, MULTIPLIERS):
            slots = self._slots(hashes[rest], multiplier)
            ids[slots] = rest
            keys[slots] = hashes[rest]
            rest = rest[ids[slots] != rest]
        self.rest = {int(hashes[i]): int(i) for i in rest}

    @staticmethod
    def _slots(hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
        return ((hashes * multiplier) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece id of each hash, or -1."""
        slots = self._slots(hashes, MULTIPLIERS[0])
        found = np.where(self.keys[0][slots] == hashes, self.ids[0][slots], -1)
        missed = np.flatnonzero(found < 0)
        slots = self._slots(hashes[missed], MULTIPLIERS[1])
        found[missed] = np.where(self.keys[1][slots] == hashes[missed], self.ids[1][slots], -1)
        for value, piece in self.rest.items():
            found[hashes == np.uint64(value)] = piece
        return found

    def edges(self, text: np.ndarray) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each end in words of equal length, (start, rows, pieces) of the pieces that end there."""
        rows, length = text.shape
        rolling = np.zeros((length, rows), np.uint64)
        ends = []
        for end in range(1, length + 1):
            low = max(0, end - LONGEST_PIECE)
            rolling[low:end] = rolling[low:end] * BASE + (text[:, end - 1].astype(np.uint64) + np.uint64(1))
            found = self.find(rolling[low:end].ravel()).reshape(end - low, rows)
            here = []
            for start in range(low, end):
                hit = np.flatnonzero(found[start - low] >= 0)
                if hit.size:
                    here.append((start, hit, found[start - low][hit]))
            ends.append(here)
        return ends

    def _by_length(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for length in np.unique(lengths):
            group = order[np.searchsorted(lengths[order], length) : np.searchsorted(lengths[order], length, "right")]
            for at in range(0, group.size, 1 << 13):
                part = group[at : at + (1 << 13)]
                yield part, np.frombuffer(b"".join([words[i] for i in part]), np.uint8).reshape(part.size, length)

    @staticmethod
    def _forward(edges: list, rows: int, weights: np.ndarray) -> np.ndarray:
        """Log probability (natural) of each word's first n bytes, under each column of ``weights``."""
        sums = np.full((len(edges) + 1, rows, weights.shape[1]), -np.inf)
        sums[0] = 0.0
        for end, here in enumerate(edges, 1):
            for start, hit, piece in here:
                sums[end][hit] = np.logaddexp(sums[end][hit], sums[start][hit] + weights[piece])
        return sums

    def log_probabilities(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """Natural-log marginal probability of each word under each column of log piece ``weights``."""
        parts, source = split_long(words)
        out = np.zeros((len(parts), weights.shape[1]))
        for group, text in self._by_length(parts):
            out[group] = self._forward(self.edges(text), group.size, weights)[-1]
        if source is None:
            return out
        summed = np.zeros((len(words), weights.shape[1]))
        np.add.at(summed, source, out)
        return summed

    def expected_counts(self, words: list[bytes], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used over ``counts`` copies of each word, averaged over segmentations."""
        parts, source = split_long(words)
        counts = counts if source is None else counts[source]
        used = np.zeros(self.size)
        column = weights[:, None]
        for group, text in self._by_length(parts):
            edges = self.edges(text)
            before = self._forward(edges, group.size, column)[:, :, 0]
            after = np.full_like(before, -np.inf)
            after[-1] = 0.0
            for end in range(len(edges), 0, -1):
                for start, hit, piece in edges[end - 1]:
                    way = weights[piece] + after[end][hit]
                    after[start][hit] = np.logaddexp(after[start][hit], way)
                    share = np.exp(before[start][hit] + way - before[-1][hit]) * counts[group[hit]]
                    used += np.bincount(piece, share, self.size)
        return used


def lattice(tokenizer_dir: str) -> Lattice:
    """The vocabulary's lattice, remembered by each process."""
    return remembered(("lattice", tokenizer_dir), lambda: Lattice(vocabulary_pieces(tokenizer_dir)))


def starting_weights(size: int) -> np.ndarray:
    """Log piece weights from the vocabulary's own order, most frequent merges first."""
    weights = 1.0 / (np.arange(size) + 100.0)
    return np.log(weights / weights.sum())
