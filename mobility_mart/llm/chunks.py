"""Content-defined chunking, so that identical passages produce identical chunks."""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from mobility_mart.llm.blocks import get_bytes_and_offsets

_WINDOW_BYTES = 32
# A fixed random number for each byte value.
_GEAR_TABLE = np.random.RandomState(0).randint(0, 2**32, 256, dtype=np.uint32)


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that uses a rolling Gear hash to target ``usual`` bytes per chunk."""

    least: int = 512
    usual: int = 2048
    most: int = 8192

    def __post_init__(self):
        # With shorter chunks, a text's first boundary could hash bytes from the previous text.
        if not _WINDOW_BYTES <= self.least < self.usual <= self.most:
            raise ValueError(f"Need {_WINDOW_BYTES} <= least < usual <= most")

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into an ordered list of chunks. An empty text yields one empty chunk."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_candidate = _gear_hashes(data) < 2**32 // (self.usual - self.least + 1)
        candidates = [
            *(np.flatnonzero(is_candidate) + 1).tolist(),
            len(data) + self.most,
        ]
        cut_points, list_offsets = [0], [0]
        for start, end in pairwise(text_offsets.tolist()):
            while True:
                start = min(
                    candidates[bisect_left(candidates, start + self.least)],
                    start + self.most,
                    end,
                )
                cut_points.append(start)
                if start == end:
                    break
            list_offsets.append(len(cut_points) - 1)
        buffers = [
            None,
            pa.py_buffer(np.array(cut_points, np.int32)),
            pa.py_buffer(data),
        ]
        chunks = pa.Array.from_buffers(pa.binary(), len(cut_points) - 1, buffers)
        return pa.ListArray.from_arrays(list_offsets, chunks)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute each byte's Gear hash: the window's table values, left-shifted by lag and summed."""
    hashes = _GEAR_TABLE.take(data)
    shift = 1
    while shift < _WINDOW_BYTES:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes
