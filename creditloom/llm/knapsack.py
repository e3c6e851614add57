"""Select how many documents of each length to include so that their total length matches a budget."""

import numpy as np

# Portion of the budget solved by dynamic programming. The DP table has twice this many entries.
EXACT_BUDGET = 1 << 16


def select_within_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    rng: np.random.Generator,
    exact_budget: int = EXACT_BUDGET,
) -> np.ndarray:
    """Return how many documents to select for each distinct positive length, out of the available ``counts``.

    All but ``exact_budget`` of the budget is allocated proportionally, which preserves the length
    distribution. A bounded knapsack over the remaining documents then gets as close as possible to the
    remaining budget, breaking ties in favour of the smaller total.
    """
    selected = _allocate_proportionally(lengths, counts, budget - exact_budget, rng)
    return selected + _solve_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate the budget proportionally, longest first, so that shorter lengths absorb the rounding error."""
    selected = np.zeros_like(counts)
    available = int(lengths @ counts)
    for index in np.argsort(-lengths):
        if budget <= 0:
            break
        length = int(lengths[index])
        count = int(counts[index])
        selected[index] = quota = min(
            int(count * budget / available + rng.random()), count, budget // length
        )
        budget -= quota * length
        available -= count * length
    return selected


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    # Sums of twice the budget or more are no closer to it than the empty selection.
    table_size = 2 * budget + 1
    items = _binary_split_counts(np.minimum(counts, (table_size - 1) // lengths))
    reachable = np.arange(table_size) == 0
    last_item = np.zeros(table_size, np.int32)
    for item_id in rng.permutation(len(items)):
        if reachable[budget]:
            break
        index, num_docs = items[item_id]
        weight = num_docs * lengths[index]
        new_sums = weight + np.flatnonzero(reachable[:-weight] > reachable[weight:])
        reachable[new_sums], last_item[new_sums] = True, item_id

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = sums[np.argmin(np.abs(sums - budget))]
    while total:
        index, num_docs = items[last_item[total]]
        selected[index] += num_docs
        total -= num_docs * lengths[index]
    return selected


def _binary_split_counts(counts: np.ndarray) -> list[tuple[int, int]]:
    """Split each count into 1, 2, 4, ... plus a remainder, so that every number up to the count is a subset sum."""
    items = []
    for index, count in enumerate(counts.tolist()):
        num_docs = 1
        while count > 0:
            items.append((index, min(num_docs, count)))
            count, num_docs = count - num_docs, 2 * num_docs
    return items
