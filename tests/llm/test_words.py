"""What the helpers for many texts leave behind."""

from pathlib import Path

import numpy as np

from trustpanel.llm.words import lean


def resident_mb() -> int:
    """Memory of this process that no file backs."""
    rows = dict(line.split(":", 1) for line in Path("/proc/self/status").read_text().splitlines())
    return int(rows["RssAnon"].split()[0]) // 1024


def test_a_finished_task_gives_its_freed_memory_back():
    kept, during = [], []

    def run(batches):
        blocks = [np.ones(12_000) for _ in range(1000)]
        # The newest block outlives the task, so the memory below it is not given back by itself.
        kept.append(blocks.pop())
        during.append(resident_mb())
        yield from batches

    assert list(lean(run)(iter([]))) == []
    assert resident_mb() < during[0] - 80
