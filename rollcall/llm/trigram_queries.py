"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries use lowercase
ASCII, so they may produce false positives but never false negatives.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

# Larger sets of alternatives are not expanded. This only makes a query less selective.
_MAX_EXACT_STRINGS = 32
_MAX_CLASS_SIZE = 8


class TrigramQuery(NamedTuple):
    """A boolean query: AND of its terms if ``needs_all``, otherwise OR. Each term is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        return {
            gram
            for term in self.terms
            for gram in ([term] if isinstance(term, str) else term.trigrams())
        }


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every match of ``pattern`` satisfies.

    Returns ``MATCH_ALL`` if the pattern requires no trigrams or uses Java-specific syntax.
    """
    if r"\v" in pattern or re.search(r"\[[^\]]*(?<!\\)\[", pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, frozenset(query for query in queries if query != MATCH_ALL)
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a node sequence can match if there are few enough, otherwise a trigram query."""
    required, exact_strings = [], {""}
    for result in (_analyze_node(*node) for node in nodes):
        if isinstance(result, TrigramQuery):
            required += [_as_query(exact_strings), result]
            exact_strings = {""}
        elif len(exact_strings) * len(result) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(opcode, argument) -> set[str] | TrigramQuery:
    match opcode:
        case syntax.LITERAL if argument < 128:
            return {chr(argument).lower()}
        case syntax.RANGE if argument[1] < 128:
            return {chr(code).lower() for code in range(argument[0], argument[1] + 1)}
        case syntax.IN:
            members = _merge_alternatives(
                [_analyze_node(*member) for member in argument]
            )
            return (
                members
                if isinstance(members, set) and len(members) <= _MAX_CLASS_SIZE
                else MATCH_ALL
            )
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{""}, _analyze_sequence(body)])
            # Unrolling more than three repetitions yields no new trigrams.
            unrolled = _analyze_sequence(list(body) * min(min_repeats, 3))
            return unrolled if min_repeats == max_repeats <= 3 else _as_query(unrolled)
    return MATCH_ALL


def _merge_alternatives(
    alternatives: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))
