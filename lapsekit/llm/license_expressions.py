"""Parse and evaluate SPDX license expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0 AND Zlib)``."""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import NamedTuple

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN_PATTERN = re.compile(r"[ \t]*+([()]|[a-z0-9]++(?:[.-][a-z0-9]++)*+\+?)")


class LicenseTerms(NamedTuple):
    """The licenses referenced by an expression, and whether the allowlist satisfies it."""

    licenses: list[str]
    permitted: bool


def to_postfix(text: str, start: int = 0) -> tuple[list[str], int]:
    """Parse the lowercase expression at ``start`` and return its postfix tokens and end offset.

    Uses the shunting-yard algorithm. Parsing stops before the first token that cannot continue the expression, such as
    a comment terminator or trailing prose. Raises ``ValueError`` if the expression is incomplete at that point.
    """
    output = []
    operator_stack = []
    depth = 0
    expect_operand = True
    end = start
    while match := TOKEN_PATTERN.match(text, end):
        token = match[1]
        if expect_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expect_operand and token not in (*PRECEDENCE, ")"):
            output.append(token)
            expect_operand = False
        elif not expect_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
        end = match.end()
    if expect_operand or depth:
        raise ValueError("the licence expression is not complete")
    return output + operator_stack[::-1], end


def evaluate(postfix: list[str], permitted: Collection[str]) -> LicenseTerms:
    """Evaluate a postfix expression against the ``permitted`` allowlist.

    ``or`` requires either operand to be permitted; ``and`` requires both. A license exception only adds permissions, so
    ``a with b`` is permitted if either ``a`` or the whole phrase is in the allowlist. Raises ``ValueError`` unless both
    operands of ``with`` are plain identifiers. A trailing ``+`` is stripped, since it includes the stated version.
    """
    licenses, stack = [], []
    for token in postfix:
        if token not in PRECEDENCE:
            licenses.append(token.removesuffix("+"))
            stack.append((licenses[-1], licenses[-1] in permitted))
            continue
        (right_name, right), (left_name, left) = stack.pop(), stack.pop()
        if token == "with":
            if left_name is None or right_name is None:
                raise ValueError("'with' joins one licence and one exception")
            right = f"{left_name} with {licenses.pop()}" in permitted
        stack.append((None, left and right if token == "and" else left or right))
    return LicenseTerms(licenses, stack[0][1])
