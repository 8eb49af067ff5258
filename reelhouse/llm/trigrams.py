"""Which trigrams must a text contain for a regular expression to match?

``trigram_query`` turns a pattern into a conjunction of alternatives: every clause is a list of
trigram sets, of which at least one must be present in full.  Letters are folded to lower case, so
the query holds for either case.  Parts that may match too many strings only split the
pattern; a pattern with no such clause has to be searched in every text.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser

MAX_STRINGS = 64


def _strings(item) -> set[str] | None:
    """All strings that a parsed item matches, or None if there are too many."""
    kind, arg = item
    if kind is op.LITERAL:
        return {chr(arg).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in arg):
        return {chr(c).lower() for _, c in arg}
    if kind is op.SUBPATTERN:
        return _sequence(arg[3])
    if kind is op.BRANCH:
        options = [_sequence(x) for x in arg[1]]
        return None if None in options else set().union(*options)
    if kind is op.MAX_REPEAT and arg[1] == 1:
        once = _sequence(arg[2])
        return once if once is None or arg[0] else once | {""}
    return None


def _sequence(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all must hold; an empty list means that every text has to be searched."""
    clauses, run = [], {""}

    def close() -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:  # an alternative that contains another one adds nothing
            clauses.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))

    for item in parser.parse(pattern):
        more = _strings(item)
        if more is None or len(run) * len(more) > MAX_STRINGS:
            close()
            run = more if more is not None else {""}
        else:
            run = {a + b for a in run for b in more}
    close()
    return clauses
