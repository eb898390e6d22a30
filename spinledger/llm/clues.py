"""Extract required literals from regular expressions to prefilter texts with cheap substring searches."""

import re
from collections.abc import Iterable, Iterator

# The empty string is a substring of every text.
_MATCH_ANY = frozenset({""})

# Matches a group opener, escape, character class, quantifier, run of unquantified letters, or any other character.
_TOKEN_PATTERN = r"(?s)\(\?(?:[:=!]|<[=!])?|\\[bBdDsSwW\W]|\[[^][\\]+\]|(?:[?*+]|\{[\d,]+\})[?+]?|[a-z]+(?![?*+{])|."
_UNSUPPORTED_TOKENS = {"(?", "\\", "[", "{"}


def extract_required_literals(patterns: Iterable[str]) -> list[str]:
    """Return lowercase literals such that every match of any pattern contains one, or ``[""]`` if undetermined."""
    literals: set[str] = set()
    for pattern in patterns:
        tokens = re.findall(_TOKEN_PATTERN, pattern)
        literals |= (
            _MATCH_ANY
            if _UNSUPPORTED_TOKENS.intersection(tokens)
            else _extract_group_literals(iter(tokens))
        )
    return sorted(
        literal
        for literal in literals
        if not any(other in literal for other in literals - {literal})
    )


def _extract_group_literals(tokens: Iterator[str]) -> frozenset[str]:
    """Return a group's required literals, choosing from each branch the part whose shortest literal is longest."""
    branches = [[_MATCH_ANY]]
    while (token := next(tokens, ")")) != ")":
        parts = branches[-1]
        if token == "|":
            branches.append([_MATCH_ANY])
        elif token.startswith("("):
            group_literals = _extract_group_literals(tokens)
            parts.append(group_literals if token in ("(", "(?:") else _MATCH_ANY)
        elif token.startswith(("?", "*", "{0")):
            parts[-1] = _MATCH_ANY
        else:
            parts.append(
                frozenset({token}) if re.fullmatch("[a-z]+", token) else _MATCH_ANY
            )
    return frozenset().union(
        *(
            max(parts, key=lambda literals: min(map(len, literals)))
            for parts in branches
        )
    )
