"""Re-Pair grammar compression (Larsson and Moffat, "Off-line dictionary-based compression", 2000)."""

from collections import defaultdict
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise

type Pair = tuple[int, int]

_BORDER, _GONE = -1, -2


def re_pair(
    sequences: Iterable[Iterable[int]], num_terminals: int
) -> tuple[list[Pair], list[list[int]]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice across all sequences.

    Returns the grammar rules and the compressed sequences. Rule ``r`` expands symbol ``num_terminals + r`` into two
    lower-numbered symbols.
    """
    symbols = [
        _BORDER,
        *(symbol for sequence in sequences for symbol in (*sequence, _BORDER)),
    ]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    pair_positions: defaultdict[Pair, set[int]] = defaultdict(set)
    for i, pair in enumerate(pairwise(symbols)):
        pair_positions[pair].add(i)
    heap = [(-len(positions), pair) for pair, positions in pair_positions.items()]
    heapify(heap)

    rules: list[Pair] = []
    while heap:
        priority, pair = heappop(heap)
        count = len(pair_positions[pair])
        if count < 2 or _BORDER in pair:
            continue
        if count < -priority:
            heappush(heap, (-count, pair))
            continue
        new_symbol = num_terminals + len(rules)
        new_pairs = set()
        rules.append(pair)
        for i in sorted(pair_positions[pair]):
            # In a run of identical symbols, the previous replacement may have consumed this pair's first symbol.
            if symbols[i] == _GONE:
                continue
            left = prev_index[i]
            second = next_index[i]
            right = next_index[next_index[i]]
            pair_positions[symbols[left], pair[0]].discard(left)
            pair_positions[pair[1], symbols[right]].discard(second)
            symbols[i], symbols[second], next_index[i], prev_index[right] = (
                new_symbol,
                _GONE,
                right,
                i,
            )
            for start, new_pair in (
                (left, (symbols[left], new_symbol)),
                (i, (new_symbol, symbols[right])),
            ):
                pair_positions[new_pair].add(start)
                new_pairs.add(new_pair)
        for new_pair in new_pairs:
            heappush(heap, (-len(pair_positions[new_pair]), new_pair))

    compressed = [symbol for symbol in symbols if symbol != _GONE]
    boundaries = [i for i, symbol in enumerate(compressed) if symbol == _BORDER]
    return rules, [compressed[start + 1 : end] for start, end in pairwise(boundaries)]
