"""Size-tiered compaction that limits the number of stored runs without repeatedly rewriting the large ones."""

from collections.abc import Sequence


def count_runs_to_keep(sizes: Sequence[int]) -> int:
    """Return how many of the oldest runs to exclude from compaction, leaving at least two to merge.

    A run is kept while it is larger than all newer runs combined. It therefore at least doubles in size whenever it
    is rewritten, so each row is rewritten only a logarithmic number of times.
    """
    keep_count = 0
    while keep_count < len(sizes) - 2 and sizes[keep_count] > sum(
        sizes[keep_count + 1 :]
    ):
        keep_count += 1
    return keep_count
