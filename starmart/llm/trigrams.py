"""Boolean trigram queries from regular expressions.

Any text that a pattern matches holds all trigrams of at least one of its clauses, so an index of
trigrams finds every text worth matching. Trigrams are lower-case: letters match in either case.
"""

from __future__ import annotations

from re import _parser

#: A set or repetition that stands for more strings than this ends the literal that it is in.
MOST_BRANCHES = 8


def trigrams(literal: str) -> frozenset[str]:
    return frozenset(literal[i : i + 3] for i in range(len(literal) - 2))


def _extend(states: set[tuple[frozenset[str], str]], items) -> set[tuple[frozenset[str], str]]:
    """Each state holds the trigrams found so far and the literal that just precedes."""
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            states = {(found, literal + chr(value).lower()) for found, literal in states}
        elif name == "SUBPATTERN":
            states = _extend(states, value[-1])
        elif name == "BRANCH":
            states = set().union(*(_extend(states, branch) for branch in value[1]))
        elif name == "IN" and len(value) <= MOST_BRANCHES and all(str(k) == "LITERAL" for k, _ in value):
            states = {(found, literal + chr(code).lower()) for found, literal in states for _, code in value}
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            states = states | _extend(states, value[2])
        elif name == "AT":
            continue
        else:
            if name == "MAX_REPEAT" and value[0] > 0:
                states = _extend(states, value[2])
            states = {(found | trigrams(literal), "") for found, literal in states}
    return states


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Clauses of which a matching text fulfils one, each a set of trigrams it must hold.

    An empty list means that the pattern has matches without any mandatory trigram.
    """
    states = _extend({(frozenset(), "")}, _parser.parse(pattern))
    clauses = {found | trigrams(literal) for found, literal in states}
    least = [clause for clause in clauses if not any(other < clause for other in clauses)]
    return sorted(least, key=sorted) if all(least) else []
