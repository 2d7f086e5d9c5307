"""Split Spark SQL scripts into statements and find their table and function identifiers."""

import re
from collections.abc import Callable, Iterator

# String literals and comments, whose contents must not be rewritten.
STRING = r"""(?<!\w)[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_COMMENT = r"--[^\n]*|/\*(?!\+).*?\*/"
NAME = r"(?:\w+|`(?:[^`]|``)+`)"
PATH = rf"{NAME}(?:\.{NAME})*"
_TOKEN = re.compile(rf"{STRING}|(?P<comment>{_COMMENT})|(?P<path>{PATH})|\S", re.DOTALL)

# Identifier roles.
READ = "read"
TARGET = "target"
FUNCTION = "function"
OTHER = "other"

_TARGET_PREFIX_KEYWORDS = {
    "DESCRIBE",
    "EXISTS",
    "INTO",
    "OVERWRITE",
    "TABLE",
    "TO",
    "VIEW",
}
_FROM_END_KEYWORDS = {
    "GROUP",
    "HAVING",
    "LIMIT",
    "ORDER",
    "SET",
    "DROP",
    "VALUES",
    "WHERE",
    "WINDOW",
}


def statements(script: str) -> list[str]:
    """Strip comments from a script and split it into statements."""
    script = _TOKEN.sub(lambda token: " " if token["comment"] else token[0], script)
    ends = [token.start() for token in _TOKEN.finditer(script) if token[0] == ";"]
    segments = (
        script[start + 1 : end].strip()
        for start, end in zip([-1, *ends], [*ends, None])
    )
    return [segment for segment in segments if segment]


def names(statement: str) -> Iterator[tuple[re.Match, str]]:
    """Yield each word or qualified identifier with its role, inferred from adjacent tokens."""
    tokens = list(_TOKEN.finditer(statement))
    words = ["", *(token[0].upper() for token in tokens), ""]
    # Track the current clause at each level of nested parentheses.
    clause_stack = [""]
    for token, prev_word, word, next_word in zip(tokens, words, words[1:], words[2:]):
        expects_table = clause_stack[-1] == "FROM" and prev_word in (
            "FROM",
            "JOIN",
            ",",
            "(",
        )
        if token["path"]:
            if prev_word in _TARGET_PREFIX_KEYWORDS or (
                prev_word == "LIKE" and clause_stack == [""]
            ):
                yield token, TARGET
            elif next_word == "(":
                yield token, FUNCTION
            else:
                yield token, (
                    READ if expects_table and word not in ("SELECT", "WITH") else OTHER
                )
        if word == "(":
            clause_stack.append("FROM" if expects_table else "")
        elif word == ")" and len(clause_stack) > 1:
            clause_stack.pop()
        elif (
            word == "FROM"
            and (clause_stack[-1] or prev_word in ("", "("))
            and prev_word != "DISTINCT"
        ):
            clause_stack[-1] = word
        elif word in ("SELECT", "WITH", "DELETE") or (
            word in _FROM_END_KEYWORDS and clause_stack[-1]
        ):
            clause_stack[-1] = word


def rename_identifiers(statement: str, rename: Callable[[str, str], str]) -> str:
    """Apply `rename(name, role)` to tables, functions and dataset-qualified column references."""
    identifiers = list(names(statement))
    source_tables = {
        unquote_identifier(token[0]).lower()
        for token, role in identifiers
        if role == READ and "." in token[0]
    }
    parts, offset = [], 0
    for token, role in identifiers:
        path = token[0]
        if role != OTHER:
            path = rename(path, role)
        else:
            ends = (part.end() for part in re.finditer(NAME, path))
            if end := next(
                (
                    end
                    for end in ends
                    if unquote_identifier(path[:end]).lower() in source_tables
                ),
                None,
            ):
                path = rename(path[:end], READ) + path[end:]
        parts += [statement[offset : token.start()], path]
        offset = token.end()
    return "".join(parts) + statement[offset:]


def unquote_identifier(identifier: str) -> str:
    """Remove backticks from an identifier."""
    return identifier.replace("`", "")
