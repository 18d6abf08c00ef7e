"""Parse SPDX licence expressions with the shunting-yard algorithm and evaluate their effective licence category."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import IntEnum


class LicenseCategory(IntEnum):
    """Licence categories from least to most permissive. ``AND`` takes the minimum and ``OR`` the maximum."""

    RESERVED = 0
    UNKNOWN = 1
    RESTRICTED = 2
    COPYLEFT = 3
    WEAK_COPYLEFT = 4
    PERMISSIVE = 5
    PUBLIC_DOMAIN = 6


# Licence families, written as SPDX identifier prefixes and grouped by category.
_FAMILIES_BY_CATEGORY = {
    LicenseCategory.RESERVED: ("all-rights-reserved",),
    LicenseCategory.RESTRICTED: (
        "busl",
        "cc-by-nc",
        "cc-by-nc-nd",
        "cc-by-nc-sa",
        "cc-by-nd",
        "sspl",
    ),
    LicenseCategory.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    LicenseCategory.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    LicenseCategory.PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "zlib",
    ),
    LicenseCategory.PUBLIC_DOMAIN: ("0bsd", "cc0", "unlicense"),
}
CATEGORY_BY_FAMILY = {
    family: category
    for category, families in _FAMILIES_BY_CATEGORY.items()
    for family in families
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_ATOM_PRECEDENCE = 4
_IDENTIFIER_PATTERN = re.compile(r"[a-z0-9][a-z0-9.:-]*\+?")
_TOKEN_PATTERN = re.compile(rf"{_IDENTIFIER_PATTERN.pattern}|\S")


class ExpressionError(ValueError):
    """Raised when a licence expression is malformed."""


@dataclass(frozen=True)
class LicenseEvaluation:
    """An evaluated expression: its canonical text, licence families and effective category."""

    text: str
    labels: frozenset[str]
    terms: LicenseCategory
    precedence: int = _ATOM_PRECEDENCE


def evaluate(expression: str) -> LicenseEvaluation:
    """Evaluate an expression case-insensitively. ``WITH`` has the highest precedence, then ``AND``, then ``OR``."""
    stack: list[LicenseEvaluation] = []
    for token in to_postfix(expression):
        if token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(combine(token, left, right))
        else:
            stack.append(classify_license(token))
    return stack[0]


def to_postfix(expression: str) -> list[str]:
    """Validate an expression and return its lowercase tokens in postfix order."""
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand = True
    for token in _TOKEN_PATTERN.findall(expression.lower()):
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ExpressionError(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            if not _IDENTIFIER_PATTERN.fullmatch(token):
                raise ExpressionError(f"unexpected {token!r}")
            output.append(token)
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                raise ExpressionError("unexpected ')'")
        expects_operand = token == "(" or token in _PRECEDENCE
    if expects_operand or "(" in operator_stack:
        raise ExpressionError("the expression ends too early")
    return output + operator_stack[::-1]


def classify_license(identifier: str) -> LicenseEvaluation:
    """Classify a lowercase licence identifier by its longest matching family prefix, defaulting to ``other``."""
    families = [
        family
        for family in CATEGORY_BY_FAMILY
        if f"{identifier.rstrip('+')}-".startswith(f"{family}-")
    ]
    family = max(families, key=len, default="other")
    return LicenseEvaluation(
        identifier,
        frozenset([family]),
        CATEGORY_BY_FAMILY.get(family, LicenseCategory.UNKNOWN),
    )


def combine(
    operator: str, left: LicenseEvaluation, right: LicenseEvaluation
) -> LicenseEvaluation:
    """Apply ``and``, ``or`` or ``with`` to two evaluated operands.

    A ``with`` exception relaxes copyleft to weak copyleft and leaves other categories unchanged.
    """
    precedence = _PRECEDENCE[operator]
    operand_texts = [
        f"({operand.text})" if operand.precedence < precedence else operand.text
        for operand in (left, right)
    ]
    text = f" {operator.upper()} ".join(operand_texts)
    if operator != "with":
        select_category = min if operator == "and" else max
        return LicenseEvaluation(
            text,
            left.labels | right.labels,
            select_category(left.terms, right.terms),
            precedence,
        )
    if left.precedence != _ATOM_PRECEDENCE or right.precedence != _ATOM_PRECEDENCE:
        raise ExpressionError("WITH joins one licence and one exception")
    return LicenseEvaluation(
        text,
        left.labels,
        (
            LicenseCategory.WEAK_COPYLEFT
            if left.terms == LicenseCategory.COPYLEFT
            else left.terms
        ),
        precedence,
    )
