"""Parse SPDX license expressions, e.g. ``(MIT OR Apache-2.0) AND GPL-2.0+ WITH Bison-exception-2.2``."""

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from funnelmart.llm.license_templates import CATEGORIES, FAMILIES

_TOKEN_PATTERN = re.compile(
    rb"[ \t:]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)
# Version range suffixes don't change what a license permits.
_VERSION_RANGE_PATTERN = re.compile(r"(-only|-or-later|\+)$", re.IGNORECASE)
_OPERATORS = ("and", "or", "with")


class License(NamedTuple):
    """A license identifier and its category from ``CATEGORIES``."""

    name: str
    category: str


def _resolve_license(identifier: str, known_licenses: Mapping[str, License]) -> License:
    name = _VERSION_RANGE_PATTERN.sub("", identifier)
    categories = (
        category
        for category, pattern in FAMILIES
        if re.match(f"(?i)({pattern})(-|$)", name)
    )
    return known_licenses.get(name.lower()) or License(
        name, next(categories, "unknown")
    )


def _select_governing_license(alternatives: Iterable[list[License]]) -> License:
    """Return the most permissive of each alternative's strictest license. Ties go to the first."""

    def get_permissiveness(license_: License) -> int:
        return CATEGORIES.index(license_.category)

    return max(
        (
            min(licenses, key=get_permissiveness)
            for licenses in alternatives
            if licenses
        ),
        key=get_permissiveness,
    )


def parse_expression(
    text: bytes | memoryview, start: int, known_licenses: Mapping[str, License]
) -> tuple[License, int] | None:
    """Return the governing license and end offset of the expression at ``start``, if there is one.

    ``AND`` has higher precedence than ``OR``, and a ``WITH`` exception doesn't change a license's
    category. Parsing stops at the end of the line or before the first unexpected token, such as a
    comment terminator, and any open parentheses are closed implicitly. ``known_licenses`` maps
    lowercase identifiers to licenses.
    """
    # One stack entry per nesting level: its OR alternatives, each a list of licenses joined by AND.
    stack, expected, end = [[[]]], "license", None

    def close_group() -> None:
        if any(alternatives := stack.pop()):
            stack[-1][-1].append(_select_governing_license(alternatives))

    while token_match := _TOKEN_PATTERN.match(text, start):
        token = token_match[1].decode()
        start = token_match.end()
        token_type = token.lower() if token.lower() in (*_OPERATORS, *"()") else "name"
        match expected, token_type:
            case "license", "(":
                stack.append([[]])
            case "license", "name":
                stack[-1][-1].append(_resolve_license(token, known_licenses))
                expected, end = "operator", start
            case "exception", "name":
                expected, end = "operator", start
            case "operator", ")" if len(stack) > 1:
                close_group()
                end = start
            case "operator", "with":
                expected = "exception"
            case "operator", "and":
                expected = "license"
            case "operator", "or":
                stack[-1].append([])
                expected = "license"
            case _:
                break
    while len(stack) > 1:
        close_group()
    return (_select_governing_license(stack[0]), end) if end else None
