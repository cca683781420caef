"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence

from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)


def merge_runs[K](runs: Sequence[Iterable[K]]) -> Iterator[tuple[K, int]]:
    """Merge sorted runs, yielding (key, run index) pairs in ascending order. Ties are broken by run index.

    Each internal node stores the loser of its comparison, so replacing the winner takes one comparison per level.
    """
    if not runs:
        return
    iterators = [iter(run) for run in runs]

    def read_next(run_index: int) -> tuple:
        # An exhausted run returns the sentinel (True,), which sorts after every (False, key, run_index).
        return next(((False, key, run_index) for key in iterators[run_index]), (True,))

    winners = [()] * len(runs) + [
        read_next(run_index) for run_index in range(len(runs))
    ]
    losers = [()] * len(runs)
    for node in reversed(range(1, len(runs))):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        _, key, run_index = winner
        yield key, run_index
        winner = read_next(run_index)
        node = (len(runs) + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
