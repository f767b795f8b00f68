"""A minimal acyclic transducer from words to token ids, as flat arrays that can be memory-mapped.

Each arc consumes one byte or the end-of-word label, and emits the common prefix of the remaining
ids of all words that use it. With outputs emitted this early, merging states with identical arcs
gives the minimal automaton, which shares suffixes as well as prefixes (Mihov and Maurel, 2001).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from pagetide.llm.arrays import (
    ListBuilder,
    find,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

# Label 0 marks the end of a word, and label b + 1 represents byte b.
_NUM_LABELS = 257


@dataclass(frozen=True)
class Transducer:
    """Arc i has the key `state * 257 + label` and emits `outputs[offsets[i]:offsets[i + 1]]`.

    States are numbered in reverse topological order: 0 is final, and the last is the start state.
    """

    keys: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, tuple[int, ...]]) -> "Transducer":
        states: dict[tuple, int] = {(): 0}

        def build_state(entries: list[tuple], depth: int, num_emitted: int) -> int:
            arcs = []
            for byte, branch in groupby(
                entries, lambda entry: entry[0][depth : depth + 1]
            ):
                branch = list(branch)
                ids = (
                    branch[0][1]
                    if len(branch) == 1
                    else commonprefix([ids for _, ids in branch])
                )
                target = build_state(branch, depth + 1, len(ids)) if byte else 0
                arcs.append((byte[0] + 1 if byte else 0, target, ids[num_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(sorted(lexicon.items()), 0, 0)
        keys = [
            state * _NUM_LABELS + arc[0]
            for arcs, state in states.items()
            for arc in arcs
        ]
        targets, outputs = (
            [arc[field] for arcs in states for arc in arcs] for field in (1, 2)
        )
        parts = (
            keys,
            targets,
            lengths_to_offsets(list(map(len, outputs))),
            list(chain(*outputs)),
        )
        return cls(*(np.array(part, np.int64) for part in parts))

    def to_bytes(self) -> bytes:
        parts = [len(self.keys)], self.keys, self.targets, self.offsets, self.outputs
        return np.concatenate(parts).astype("<i8").tobytes()

    @classmethod
    def map_file(cls, path: str) -> "Transducer":
        """Memory-map a serialized transducer so that workers on one host share its pages."""
        buffer = np.asarray(np.memmap(path, "<i8", mode="r"))
        num_arcs = buffer[0]
        return cls(*np.split(buffer[1:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]))

    @property
    def start(self) -> int:
        return int(self.keys[-1]) // _NUM_LABELS if len(self.keys) else 0

    def look_up(self, words: pa.Array, results: ListBuilder) -> np.ndarray:
        """Look up a batch of words, append matches' ids to `results` and return the match mask."""
        data, word_offsets = flatten_binary_array(words)
        labels = np.insert(data.astype(np.int64) + 1, word_offsets[1:], 0)
        active = np.arange(len(words))
        positions = word_offsets[:-1] + active
        states = np.full(len(words), self.start)
        accepted, steps = np.zeros(len(words), bool), []
        while len(active):
            arcs = find(self.keys, states * _NUM_LABELS + labels[positions])
            has_arc = arcs < len(self.keys)
            active = active[has_arc]
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            steps.append((active, arcs))
            states = self.targets[arcs]
            nonfinal = states != 0
            accepted[active[~nonfinal]] = True
            active = active[nonfinal]
            positions = positions[nonfinal] + 1
            states = states[nonfinal]
        for word_indices, arcs in steps:
            lengths = (self.offsets[arcs + 1] - self.offsets[arcs]) * accepted[
                word_indices
            ]
            results.extend(
                word_indices,
                lengths,
                self.outputs[concat_ranges(self.offsets[arcs], lengths)],
            )
        return accepted
