"""Pure-Python reference implementations of conversation repair and spelling variant grouping."""

from collections import Counter, defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        if not (text or "").strip(WHITESPACE):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(rows, faults):
    """Find the cheapest edit sequence by uniform-cost search, breaking ties lexicographically by audit string."""
    heap, visited = [(0, "", 0, "^", ())], set()
    while True:
        cost, audit, pos, prev_role, lines = heappop(heap)
        if pos == len(rows) and prev_role in "^a":
            return cost, audit, lines
        # The state includes the trailing insertion count, so an audit never prunes one that extends it only by insertions.
        if (state := (pos, prev_role, len(audit) - len(audit.rstrip("I")))) in visited:
            continue
        visited.add(state)
        edits = [("I", 2, 0, role, "") for role in ("user", "assistant")]
        if pos < len(rows):
            heappush(heap, (cost + 3, audit + "D", pos + 1, prev_role, lines))
        if pos < len(rows) and faults[pos] in (None, "truncated"):
            _, original_role, text = rows[pos]
            penalty = faults[pos] == "truncated"
            edits += [("K", penalty, 1, original_role or "", text)]
            edits += [
                ("R", 2 + penalty, 1, role, text) for role in ("user", "assistant")
            ]
        for edit, edit_cost, step, role, text in edits:
            if prev_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                heappush(
                    heap,
                    (
                        cost + edit_cost,
                        audit + edit,
                        pos + step,
                        role[0],
                        (*lines, f"{role}:{text}"),
                    ),
                )


def expected_repair_report(turns):
    conversations = defaultdict(list)
    for conv_id, *row in turns:
        conversations[conv_id].append(row)
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: [(value is not None, value) for value in row])
        faults = list(detect_faults(rows))
        turn_numbers = {row[0] for row in rows} - {None}
        cost, audit, lines = find_min_cost_repair(rows, faults)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a + b not in ("su", "ua", "au")
                for a, b in pairwise((row[1] or "")[:1] for row in rows)
            ),
            cost,
            audit,
            sha256("\n".join(lines).encode()).hexdigest(),
        )


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_spelling_variants(occurrences, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other for word, other in best.items() if counts[other] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )
