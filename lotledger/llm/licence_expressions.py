"""SPDX licence expressions, such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND Zlib``.

An expression is put into postfix order by the shunting-yard algorithm, and evaluated to how much
it restricts reuse, from 0 (not at all) to 1 (no reuse).
"""

import re
from dataclasses import dataclass

# Restriction scores and their licence identifier prefixes. The longest matching prefix applies.
RESTRICTIONS = {
    0.0: ("0bsd", "cc0", "public-domain", "unlicense"),
    0.1: ("apache", "bsd", "bsl", "isc", "mit", "python", "zlib"),
    0.2: ("cc-by",),
    0.4: ("cddl", "epl", "lgpl", "mpl"),
    0.5: ("cc-by-sa", "gfdl", "odbl"),
    0.6: ("eupl", "gpl"),
    0.7: ("agpl", "sspl"),
    0.9: ("busl", "cc-by-nc", "cc-by-nd"),
    1.0: ("proprietary", "reserved"),
}
UNKNOWN_RESTRICTION = 0.8
# A WITH exception grants extra permissions, so it reduces the licence's score by this fraction.
EXCEPTION_DISCOUNT = 0.25

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_RESTRICTION_BY_FAMILY = {
    family: score for score, families in RESTRICTIONS.items() for family in families
}
_FAMILY_PATTERN = re.compile(
    "(" + "|".join(sorted(_RESTRICTION_BY_FAMILY, key=len, reverse=True)) + ")(?![a-z])"
)


@dataclass(frozen=True)
class LicenceTerms:
    """The licences named in an expression, and the score of its most permissive option."""

    licences: frozenset[str]
    restriction: float


def restriction_of(identifier: str) -> float:
    """Return the restriction score for a lower-case licence identifier."""
    match = _FAMILY_PATTERN.match(identifier)
    return _RESTRICTION_BY_FAMILY[match[1]] if match else UNKNOWN_RESTRICTION


def evaluate_expression(text: str, start: int = 0) -> LicenceTerms | None:
    """Evaluate the expression at ``start`` in lower-case text, or return None if it is malformed.

    Parsing stops at the end of the line or at the first token that cannot continue the expression.
    """
    postfix = _to_postfix(text, start)
    return None if postfix is None else _evaluate_postfix(postfix)


def _to_postfix(text: str, position: int) -> list[str] | None:
    output: list[str] = []
    operator_stack: list[str] = []
    previous, depth, allows_exception = "(", 0, False
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1], match.end()
        if previous == "(" or previous in _PRECEDENCE:
            if (
                token == ")"
                or token in _PRECEDENCE
                or (token, previous) == ("(", "with")
            ):
                return None
            (operator_stack if token == "(" else output).append(token)
            depth += token == "("
            allows_exception = previous != "with"
        elif token in _PRECEDENCE:
            if token == "with" and not allows_exception:
                return None
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth, allows_exception = depth - 1, False
        else:
            break
        previous = token
    if depth or previous == "(" or previous in _PRECEDENCE:
        return None
    return output + operator_stack[::-1]


def _evaluate_postfix(postfix: list[str]) -> LicenceTerms:
    licences: list[str] = []
    scores: list[float] = []
    for token in postfix:
        if token == "with":
            licences.pop()
            scores.pop()
            scores[-1] *= 1 - EXCEPTION_DISCOUNT
        elif token in _PRECEDENCE:
            combine = max if token == "and" else min
            scores.append(combine(scores.pop(), scores.pop()))
        else:
            licences.append(token)
            scores.append(restriction_of(token))
    return LicenceTerms(frozenset(licences), scores[0])
