import mmap
from pathlib import Path

import numpy as np

from feedloom.llm.tasks import release_memory


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_release_memory_returns_freed_memory_to_os():
    """Live arrays are interleaved with freed ones, so trimming the top of the heap is not enough."""
    arrays = [np.ones(100_000, np.uint8) for _ in range(2000)]
    release_memory()
    rss_before = resident_bytes()
    arrays[:] = arrays[::-50]
    release_memory()
    assert rss_before - resident_bytes() > 150_000_000
