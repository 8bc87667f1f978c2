"""Which trigrams a text must contain before a regular expression can match it."""

from __future__ import annotations

import itertools
import re

MAX_STRINGS = 64


def _strings(parsed) -> list[str] | None:
    """All strings that a parsed expression can match, lower-cased, if there are few."""
    out = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value).lower()]
        elif name == "SUBPATTERN":
            more = _strings(value[-1])
        elif name == "BRANCH":
            parts = [_strings(p) for p in value[1]]
            more = None if None in parts else list(itertools.chain(*parts))
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            more = [chr(c).lower() for _, c in value]
        elif name == "MAX_REPEAT" and value[1] == 1:
            more = _strings(value[2])
            more = more and [*([""] if value[0] == 0 else []), *more]
        else:
            more = None
        if more is None or len(out) * len(more) > MAX_STRINGS:
            return None
        out = [a + b for a in out for b in more]
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives for lower-cased text: it can match only if all trigrams of one are present.

    Taken from the part of the expression with the longest shortest string;
    an empty list means that no trigram is mandatory.
    """
    best: list[str] = []
    parsed = list(re._parser.parse(pattern))
    for start in range(len(parsed)):
        for stop in range(start + 1, len(parsed) + 1):
            found = _strings(parsed[start:stop])
            if found is None:
                break
            if min(map(len, found)) > max(2, min(map(len, best), default=0)):
                best = found
    return [frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in dict.fromkeys(best)]
