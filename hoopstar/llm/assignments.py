"""Extract literal assignments from source code and configuration with a language-agnostic lexer.

Supports the forms common to most languages and formats: ``name = "literal"``, ``name: literal``,
``"name": "literal"``, ``name := literal``, ``name => literal``, ``name: type = literal`` and
``table["name"] = literal``. A value may concatenate literals and previously assigned names.
Triple-quoted strings and YAML blocks may span multiple lines.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_TOKEN_PATTERN = re.compile(
    r"""
      (?<![\w\\])[bfru]{0,2}(?P<quote>\"{3}|'{3}|["'`])
        (?P<string>(?:\\.|(?!(?P=quote))[^\\])*+)(?P=quote)
    | \$\{?(?P<variable>[A-Za-z_]\w*)\}?
    | (?P<comparison>[=!<>]==?|::|://)
    | (?P<assign>:=|=>|\+=|[=:])
    | (?P<word>[\w./-]+)
    | (?P<mark>\S)
    """,
    re.VERBOSE,
)
_UNQUOTED_VALUE_PATTERN = re.compile(r"""[^\s"'`,;&()\[\]{}<>]+(?P<call>[(\[])?""")
_BLOCK_PATTERN = re.compile(
    r"""
      [bfru]{0,2}(?P<quote>\"{3}|'{3})(?P<quoted>(?s:.)*?)(?P=quote)
    | [|>][+-]?[ \r]*\n(?P<indent>[ ]+)(?P<indented>.+(?:\n(?P=indent)(?!.*:\s*[|>]).*)*+)
    """,
    re.VERBOSE,
)
_INTERPOLATION_PATTERN = re.compile(r"\$?\{([A-Za-z_]\w*)\}|\$([A-Za-z_]\w*)")


@dataclass
class Assignment:
    """An assignment's target, literal spans, and indices of earlier assignments it references."""

    target: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    uses: list[int] = field(default_factory=list)


def parse_assignments(text: str) -> list[Assignment]:
    """Return all constant assignments in order, resolving names to their latest assignment."""
    assignments: list[Assignment] = []
    bindings: dict[str, int] = {}
    for tokens in _tokenize_assignment_lines(text):
        consumed = 0
        for i, token in enumerate(tokens):
            if token.lastgroup != "assign" or token.start() < consumed:
                continue
            if not (target := _parse_target(tokens, i)):
                continue
            assignment = Assignment(target)
            if token[0] == "+=" and target in bindings:
                assignment.uses.append(bindings[target])
            consumed = _parse_value(text, tokens, i + 1, bindings, assignment)
            if assignment.literals or assignment.uses:
                bindings[target] = len(assignments)
                assignments.append(assignment)
            else:
                bindings.pop(target, None)
    return assignments


def _tokenize_assignment_lines(text: str) -> Iterator[list[re.Match]]:
    start = 0
    for line in text.split("\n"):
        if "=" in line or ":" in line:
            yield list(_TOKEN_PATTERN.finditer(text, start, start + len(line)))
        start += len(line) + 1


def _is_annotation(tokens: list[re.Match], colon_idx: int) -> bool:
    """Return whether the tokens starting at ``colon_idx`` match ``: type = value``."""
    if colon_idx < 1 or colon_idx + 3 >= len(tokens):
        return False
    colon, type_name, equals = tokens[colon_idx : colon_idx + 3]
    has_space = equals.start() > type_name.end()
    return (
        colon[0] == ":"
        and type_name.lastgroup == "word"
        and equals[0] == "="
        and has_space
    )


def _parse_target(tokens: list[re.Match], operator_idx: int) -> str | None:
    if operator_idx == 0 or _is_annotation(tokens, operator_idx):
        return None
    i = (
        operator_idx - 3
        if _is_annotation(tokens, operator_idx - 2)
        else operator_idx - 1
    )
    if tokens[i][0] == "]" and i > 0:
        i -= 1
    return tokens[i]["word"] or tokens[i]["string"] or tokens[i]["variable"]


def _parse_value(
    text: str,
    tokens: list[re.Match],
    start: int,
    bindings: dict[str, int],
    assignment: Assignment,
) -> int:
    """Parse the concatenation at token ``start`` into ``assignment`` and return its end offset."""
    end = 0
    for i in range(start, len(tokens), 2):
        token = tokens[i]
        name = token["word"] or token["variable"]
        if not token["string"] and (block := _BLOCK_PATTERN.match(text, token.start())):
            if block[block.lastgroup]:
                assignment.literals.append(block.span(block.lastgroup))
        elif token.lastgroup == "string":
            names = [a or b for a, b in _INTERPOLATION_PATTERN.findall(token["string"])]
            assignment.uses += [bindings[name] for name in names if name in bindings]
            if token["string"] and not _INTERPOLATION_PATTERN.fullmatch(
                token["string"]
            ):
                assignment.literals.append(token.span("string"))
        elif name in bindings:
            assignment.uses.append(bindings[name])
        elif i == start and not token["variable"]:
            if unquoted := _UNQUOTED_VALUE_PATTERN.match(text, token.start()):
                if not unquoted["call"]:
                    assignment.literals.append(unquoted.span())
                return unquoted.end()
        end = token.end()
        if i + 1 == len(tokens) or tokens[i + 1][0] != "+":
            break
    return end
