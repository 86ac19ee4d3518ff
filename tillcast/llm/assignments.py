"""Extract constant assignments from source code and configuration files.

A single lexer covers the syntax that most languages share: ``name = value``, ``name: value``,
``name := value``, ``"name" => value``, typed declarations, ``table["name"] = value``, setter calls,
``#define``, ``ENV``, inline shell variables, XML elements, YAML block scalars, connection strings,
and ``name``/``value`` pairs. A value may be a literal, a previously assigned name, a concatenation
or interpolation of those, or the default value of a lookup.
"""

import re
from bisect import bisect_right
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

_TOKEN = re.compile(
    r"""
      (?P<element><(?P<tag>[A-Za-z][\w.:-]*+)>\s*+(?P<content>[^<>\s]++)\s*+</(?P=tag)>)
    | (?P<string>(?<![\w\\])[bfruBFRUL]{0,2}(?P<quote>(?P<long>"{3}|'{3})|["'`])
        (?P<body>(?:\\[\s\S]|(?!(?P=quote))(?(long)[^\\]|[^\\\n]))*+)(?P=quote))
    | (?P<word>\$\{\w++\}|[\w$@][\w$.-]*+)
    | (?P<compare>[=!<>]==?|::)
    | (?P<assign>:=|=>|\+=|=|:(?!//))
    | (?P<mark>\|\||\?\?|\S|\n)
    """,
    re.VERBOSE,
)
_UNQUOTED_RUN = re.compile(r"(?P<run>\S*+)(?P<line_end>[ \t]*+(?:\#|\r?\n|\Z))?")
# Unquoted text that starts or ends like code is not treated as a value.
_CODE_START = re.compile(
    r"[\w.]++[(\[]|[A-Za-z_]\w*+(?:\.[A-Za-z_]\w*+)++$|[=:(\[{<%*&!]|\$(?!\d\w)"
)
_CODE_ENDINGS = tuple(",;({[")
_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n(?P<indent>[ \t]++)(?P<lines>\S.*+(?:\n(?P=indent).*+)*+)"
)
# Connection strings: two or more semicolon-separated settings, quoted or not.
_SETTING = re.compile(r"""(?<!\w)(\w++)=([^\s;"'`]++)""")
_SETTINGS = re.compile(
    r"""(?<!\w)\w++=[^\s;"'`]*+(?P<more>; ?\w++(?: \w++)?=[^\s;"'`]*+)*+"""
)
_INTERPOLATION = re.compile(r"[$#]?\{(\w+)\}|\$(\w+)")
_SETTER = re.compile(r"(?:^|\.)(?:set|with)_?([A-Za-z]\w*)$")

# Directives that declare a constant, type names allowed between a name and its value,
# pass-through wrapper functions, and config lookup functions that accept a default.
_DIRECTIVES = frozenset("define ENV ARG".split())
_TYPES = frozenset("string str String text varchar".split())
_WRAPPERS = frozenset("str bytes String SecretStr b64decode atob".split())
_LOOKUP_FUNCTIONS = frozenset("get getenv getProperty getOrDefault fetch env".split())


@dataclass(frozen=True, eq=False)
class Constant:
    """A literal at ``span`` in the text, or the concatenation of ``parts``.

    Only the ``length`` and ``alphabet`` of the folded value are stored, to keep memory bounded.
    """

    length: int
    alphabet: Collection[str]
    span: tuple[int, int] | None = None
    parts: tuple["Constant", ...] = ()


class Assignment(NamedTuple):
    name: str
    value: Constant


class _Token(NamedTuple):
    kind: str
    text: str
    match: re.Match | None


_END_TOKEN = _Token("mark", "\n", None)


def find_assignments(text: str) -> Iterator[Assignment]:
    """Yield every assignment whose value is constant."""
    return _AssignmentParser(text).read()


class _UnquotedRun:
    """A run of non-whitespace characters, scanned once and reused for every operator in it."""

    def __init__(self, text: str, start: int) -> None:
        match = _UNQUOTED_RUN.match(text, start)
        self.start, self.end = match.span("run")
        self._text = text
        self._ends_line = match["line_end"] is not None
        self._is_code = text.endswith(_CODE_ENDINGS, self.start, self.end)

    def value_from(self, start: int, allow_mid_line: bool) -> Constant | None:
        """Return the suffix from ``start`` as a constant, unless it looks like code.

        The run must end its line unless ``allow_mid_line`` is set.
        """
        if (
            start == self.end
            or self._is_code
            or not (self._ends_line or allow_mid_line)
        ):
            return None
        if _CODE_START.match(self._text, start, self.end):
            return None
        length, (characters, distances) = self.end - start, self._last_seen
        alphabet = _PrefixView(characters, bisect_right(distances, length))
        return Constant(length, alphabet, (start, self.end))

    @cached_property
    def _last_seen(self) -> tuple[list[str], list[int]]:
        """The distinct characters in reverse scan order, and their distances from the end."""
        distances: dict[str, int] = {}
        for distance, character in enumerate(
            reversed(self._text[self.start : self.end]), 1
        ):
            distances.setdefault(character, distance)
        return list(distances), list(distances.values())


@dataclass(frozen=True)
class _PrefixView(Collection):
    """A zero-copy view of the first ``size`` items of ``characters``, shared by a run's values."""

    characters: list[str]
    size: int

    def __len__(self) -> int:
        return self.size

    def __iter__(self) -> Iterator[str]:
        return islice(self.characters, self.size)

    def __contains__(self, character: object) -> bool:
        return character in iter(self)


class _AssignmentParser:
    def __init__(self, text: str) -> None:
        self._text = text
        self._tokens = [
            _Token(match.lastgroup, match[0], match) for match in _TOKEN.finditer(text)
        ]
        self._constants: dict[str, Constant] = {}
        self._run = _UnquotedRun(text, len(text))
        self._block_end = 0

    def read(self) -> Iterator[Assignment]:
        key_span, key_pos = None, 0
        for pos, token in enumerate(self._tokens):
            name, value = self._statement(pos, token)
            if name is None:
                continue
            if value is None:
                self._constants.pop(name, None)
                continue
            if token.text == "+=" and name in self._constants:
                value = _join([self._constants[name], value])
            # In {name: X, value: Y} and <add key="X" value="Y">, Y is assigned to X.
            if name.lower() == "value" and key_span and pos - key_pos <= 5:
                # An unquoted X whose span overlaps Y is not a valid name.
                name = (
                    self._text[slice(*key_span)]
                    if key_span[1] <= token.match.start()
                    else name
                )
            key_span = value.span if name.lower() in ("name", "key") else None
            key_pos = pos
            self._constants[name] = value
            yield Assignment(name, value)
        yield from self._connection_settings()

    def _connection_settings(self) -> Iterator[Assignment]:
        connection_strings = (
            match for match in _SETTINGS.finditer(self._text) if match["more"]
        )
        for settings in connection_strings if "=" in self._text else ():
            for setting in _SETTING.finditer(self._text, *settings.span()):
                if not _CODE_START.match(setting[2]):
                    yield Assignment(setting[1], self._literal(*setting.span(2)))

    def _token(self, pos: int) -> _Token:
        return self._tokens[pos] if 0 <= pos < len(self._tokens) else _END_TOKEN

    def _statement(self, pos: int, token: _Token) -> tuple[str | None, Constant | None]:
        """Return the target of the assignment at ``pos``, if any, and its value if constant."""
        if token.kind == "assign":
            is_annotation = token.text == ":" and self._token(pos + 2).text == "="
            name = (
                None
                if is_annotation and self._is_spaced(pos + 2)
                else self._target(pos - 1)
            )
            in_shell = (
                token.text == "="
                and name
                and name.isupper()
                and not self._is_spaced(pos)
            )
            return name, name and self._value(pos + 1, bool(in_shell))
        if token.kind == "element":
            return token.match["tag"], self._literal(*token.match.span("content"))
        if token.text in _DIRECTIVES and self._token(pos + 1).kind == "word":
            if self._token(pos + 2).kind != "assign":
                return self._token(pos + 1).text, self._value(pos + 2)
        if token.text == "(" and (setter := _SETTER.search(self._token(pos - 1).text)):
            return setter[1], self._expression(pos + 1)
        return None, None

    def _is_spaced(self, pos: int) -> bool:
        return self._text[self._token(pos).match.start() - 1] == " "

    def _target(self, pos: int) -> str | None:
        if self._token(pos).text == "]":
            pos -= 2 if self._token(pos - 1).text == "[" else 1
        elif self._token(pos - 1).text == ":" and self._token(pos + 1).text == "=":
            pos -= 2
        elif self._token(pos).text in _TYPES and self._token(pos - 1).kind == "word":
            pos -= 1
        token = self._token(pos)
        if token.kind == "string":
            return token.match["body"]
        return _normalize_name(token.text) if token.kind == "word" else None

    def _value(self, pos: int, in_shell: bool = False) -> Constant | None:
        """Parse an expression, falling back to a block scalar or an unquoted config value."""
        token = self._token(pos)
        next_token = self._token(pos + 1)
        # A string at the start of the next line is the value, unless it is a key or a docstring.
        if (
            token.text == "\n"
            and next_token.kind == "string"
            and not next_token.match["long"]
        ):
            pos += self._token(pos + 2).kind != "assign"
        if value := self._expression(pos) or self._block(token):
            return value
        if token.kind != "string" and token.match:
            start = token.match.start()
            if not self._run.start <= start < self._run.end:
                self._run = _UnquotedRun(self._text, start)
            return self._run.value_from(start, in_shell)
        return None

    def _block(self, token: _Token) -> Constant | None:
        """Parse the YAML block scalar after ``|`` or ``>``, unless it is nested in another."""
        if token.text not in ("|", ">") or token.match.start() < self._block_end:
            return None
        if not (block := _BLOCK_SCALAR.match(self._text, token.match.start())):
            return None
        start = block.start("lines")
        lines = block["lines"].rstrip()
        self._block_end = start + len(lines)
        alphabet = frozenset("".join(map(str.strip, lines.splitlines())))
        return Constant(len(lines), alphabet, (start, self._block_end))

    def _expression(self, pos: int) -> Constant | None:
        parts = []
        # An opening parenthesis at the end of a line starts a multiline expression.
        is_multiline = (
            self._token(pos).text == "(" and self._token(pos + 1).text == "\n"
        )
        pos += 2 * is_multiline
        while True:
            part, pos = self._term(pos)
            parts += [part] if part else []
            pos += is_multiline and self._token(pos).text == "\n"
            if self._token(pos).text in ("+", ".", "||", "??", "or"):
                pos += 1 + (self._token(pos + 1).text == "\n")
            elif not (part and self._token(pos).kind == "string"):
                return _join(parts) if parts else None

    def _term(self, pos: int) -> tuple[Constant | None, int]:
        """Return the constant starting at ``pos`` and the position of the next token."""
        pos += self._token(pos).text == "("
        token = self._token(pos)
        if token.kind == "string":
            return self._string(token.match), pos + 1
        if token.kind != "word":
            return None, pos
        if self._token(pos + 1).text != "(":
            return self._constants.get(_normalize_name(token.text)), pos + 1
        function_name = token.text.rpartition(".")[2]
        arg_pos = pos + 2 if function_name in _WRAPPERS else None
        if function_name in _LOOKUP_FUNCTIONS and self._token(pos + 3).text == ",":
            arg_pos = pos + 4
        if arg_pos and self._token(arg_pos + 1).text == ")":
            return self._term(arg_pos)[0], arg_pos + 2
        return None, pos + 4 if self._token(pos + 3).text == ")" else pos + 1

    def _string(self, match: re.Match) -> Constant | None:
        """Parse a string literal, folding in any interpolated constants."""
        start, end = match.span("body")
        parts = []
        for placeholder in _INTERPOLATION.finditer(self._text, start, end):
            constant = self._constants.get(placeholder[1] or placeholder[2])
            if constant or placeholder[1]:
                parts += [self._literal(start, placeholder.start()), constant]
                start = placeholder.end()
        parts = [part for part in (*parts, self._literal(start, end)) if part]
        return _join(parts) if parts else None

    def _literal(self, start: int, end: int) -> Constant | None:
        alphabet = frozenset(self._text[start:end])
        return Constant(end - start, alphabet, (start, end)) if alphabet else None


def _normalize_name(identifier: str) -> str:
    return identifier.strip("${}@").removeprefix("self.").removeprefix("this.")


def _join(parts: list[Constant]) -> Constant:
    if len(parts) == 1:
        return parts[0]
    length = min(sum(part.length for part in parts), 1 << 30)
    alphabet = frozenset().union(*(part.alphabet for part in parts))
    return Constant(length, alphabet, parts=tuple(parts))
