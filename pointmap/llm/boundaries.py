"""A compressed set of positions that finds its k-th member without being unpacked."""

from __future__ import annotations

import numpy as np

SPAN = 1 << 16


class BoundarySet:
    """The marked positions of a text, in containers of 65,536 positions.

    A container is a sorted array, a bitmap or a list of runs, whichever is smallest. Cumulative counts lead to the
    container of the k-th member, and a search inside that one container gives its position.
    """

    def __init__(self, marks: np.ndarray) -> None:
        parts = [marks[at:at + SPAN] for at in range(0, len(marks), SPAN)]
        self.containers = [_container(part) for part in parts]
        self.before = np.cumsum([0, *(np.count_nonzero(part) for part in parts)])

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """Position of the member with ``k`` members before it."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.before, k, "right")) - 1
        return at * SPAN + self.containers[at].select(k - int(self.before[at]))


class ArrayContainer:
    def __init__(self, marks: np.ndarray) -> None:
        self.members = np.flatnonzero(marks).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class BitmapContainer:
    def __init__(self, marks: np.ndarray) -> None:
        packed = np.packbits(marks, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right")) - 1
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[k - self.before[word]])


class RunContainer:
    def __init__(self, starts: np.ndarray, ends: np.ndarray) -> None:
        self.starts = starts
        self.before = np.cumsum(ends - starts) - (ends - starts)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run] + k - self.before[run])


def _container(marks: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The container that takes the fewest bytes: 2 for a member, 4 for a run, an eighth for every position."""
    edges = np.flatnonzero(marks[1:] != marks[:-1]) + 1
    runs = (len(edges) + int(marks[0]) + int(marks[-1])) // 2
    sizes = {RunContainer: 4 * runs, ArrayContainer: 2 * np.count_nonzero(marks), BitmapContainer: len(marks) / 8}
    best = min(sizes, key=sizes.get)
    if best is not RunContainer:
        return best(marks)
    edges = np.concatenate([[0] * int(marks[0]), edges, [len(marks)] * int(marks[-1])]).astype(np.int64)
    return RunContainer(edges[::2], edges[1::2])
