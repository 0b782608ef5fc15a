"""An n-gram trie with levels encoded as Elias-Fano sequences.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level lists the children of each node in the previous level, sorted by word id.
Monotone pointers give each node's child range. The ids in a range are offset by the last value
before it, which makes the whole level monotone, so a child is found by a successor search relative
to its context.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from labqc.llm.batches import sizes_to_offsets, find_run_offsets
from labqc.llm.elias_fano import EliasFano, PackedInts, join_sections, split_sections


class Nodes(NamedTuple):
    """The n-grams of a single length, in any order."""

    parents: np.ndarray  # indices into the previous level, or 0 for unigrams
    words: np.ndarray  # 64-bit hash of each n-gram's last word
    values: Sequence[np.ndarray]  # integer values to store with each n-gram


def encode_trie(levels: Sequence[Nodes]) -> bytes:
    """Serialise a trie to bytes. Word ids are indices into the trie's own sorted vocabulary."""
    vocabulary = np.sort(pd.unique(np.concatenate([nodes.words for nodes in levels])))
    sections = [
        np.array([len(nodes.values) for nodes in levels]),
        vocabulary.view(np.int64),
    ]
    word_ids = pd.Index(vocabulary)
    sorted_positions = np.zeros(1, np.int64)
    for nodes in levels:
        parents = sorted_positions[nodes.parents]
        ids = word_ids.get_indexer(nodes.words)
        order = np.argsort(parents * len(vocabulary) + ids)
        parents, ids = parents[order], ids[order]

        gaps = np.diff(ids, prepend=0)
        run_starts = find_run_offsets(parents)[:-1]
        gaps[run_starts] = ids[run_starts]
        sections += EliasFano.sections(
            sizes_to_offsets(np.bincount(parents, None, len(sorted_positions)))
        )
        sections += EliasFano.sections(sizes_to_offsets(gaps))
        for values in nodes.values:
            sections += PackedInts.sections(values[order])

        sorted_positions = np.empty(len(order), np.int64)
        sorted_positions[order] = np.arange(len(order))
    return join_sections(sections)


class NgramTrie:
    """A view of an encoded trie."""

    def __init__(self, content: pa.Buffer | bytes):
        sections = split_sections(content)
        value_counts = next(sections)
        self._word_ids = pd.Index(next(sections).view("<u8"))
        self._levels = [_Level(sections, count) for count in value_counts]

    def look_up(
        self, ngrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each prefix length, yield the matching row indices of ``ngrams`` and their values.

        Rows with a common prefix share a single lookup.
        """
        rows, nodes = np.arange(len(ngrams)), np.zeros(len(ngrams), np.int64)
        vocab_size = max(len(self._word_ids), 1)
        for depth, level in enumerate(self._levels):
            ids = self._word_ids.get_indexer(ngrams[rows, depth])
            in_vocab = ids >= 0
            codes, unique_keys = pd.factorize(
                nodes[in_vocab] * vocab_size + ids[in_vocab], sort=True
            )
            children = level.children(*np.divmod(unique_keys, vocab_size))[codes]
            rows, nodes = rows[in_vocab][children >= 0], children[children >= 0]
            yield rows, [values[nodes] for values in level.values]


class _Level:
    def __init__(self, sections: Iterator[np.ndarray], value_count: int):
        self.pointers = EliasFano(sections)
        self.words = EliasFano(sections)
        self.values = [PackedInts(sections) for _ in range(value_count)]

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word id) pair, or a negative value if missing.

        ``parents`` must be sorted.
        """
        run_offsets = find_run_offsets(parents)
        contexts = parents[run_offsets[:-1]]
        run_lengths = np.diff(run_offsets)
        starts, ends = self.pointers[contexts], self.pointers[contexts + 1]
        # ``words`` has a leading 0, so the value preceding a range is at the range's start index.
        bases, starts, ends = (
            array.repeat(run_lengths) for array in (self.words[starts], starts, ends)
        )
        children = np.full(len(word_ids), -1)
        non_leaf = np.flatnonzero(starts < ends)
        targets = bases[non_leaf] + word_ids[non_leaf]
        children[non_leaf] = (
            self.words.find(targets, starts[non_leaf] + 1, ends[non_leaf] + 1) - 1
        )
        return children
