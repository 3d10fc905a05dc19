"""Change a config document's entries and leave the rest of its text alone.

Where each entry stands is found with the standard library's TOML parser: a statement begins on a
line of its own and ends on the first line up to which it parses. So strings, arrays and comments
of any form are told apart by the parser that also reads the document.
"""

from __future__ import annotations

import json
import re
import tomllib
from bisect import bisect_left
from collections.abc import Iterator, Sequence

from driftwatch.session import ship_with_tasks

ship_with_tasks(__name__)

MARK = "﻿"
_KEY = r"""(?:[A-Za-z0-9_-]+|"(?:[^"\\\n]|\\.)*"|'[^'\n]*')"""
#: A string value on one line, with what stands before and behind it.
ONE_LINE = re.compile(rf"""([ \t]*{_KEY}(?:[ \t]*\.[ \t]*{_KEY})*[ \t]*=[ \t]*)(?:"(?:[^"\\\n]|\\.)*"|'[^'\n]*')([ \t]*(?:#.*)?\r?\n?)""")


def toml_text(value: str) -> str:
    return json.dumps(value, ensure_ascii=False).replace("\x7f", "\\u007f")


def search_text(name: str, query: str) -> str:
    return f"\n[[searches]]\nname = {toml_text(name)}\nquery = {toml_text(query)}\n"


def in_common(old: Sequence, new: Sequence) -> list[tuple[int, int]]:
    """Places of a longest common subsequence: as many items as can stay in order.

    Of all ways to match the first items of ``old``, only the one that ends first in ``new``
    counts for each length, so the work grows with the number of equal pairs.
    """
    size = min(len(old), len(new))
    start = next((i for i in range(size) if old[i] != new[i]), size)
    places: dict = {}
    for j in range(len(new) - 1, start - 1, -1):
        places.setdefault(new[j], []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(start, len(old)):
        for j in places.get(old[i], ()):
            length = bisect_left(ends, j)
            chain = (i, j, chains[length - 1] if length else None)
            ends[length : length + 1], chains[length : length + 1] = [j], [chain]
    found, chain = [], chains[-1] if chains else None
    while chain:
        found.append(chain[:2])
        chain = chain[2]
    return [(i, i) for i in range(start)] + found[::-1]


def statements(lines: list[str]) -> Iterator[tuple[int, int, dict]]:
    """First line, line behind the last, and parsed content of every header and key."""
    at = 0
    while at < len(lines):
        if not lines[at].strip() or lines[at].lstrip().startswith("#"):
            at += 1
            continue
        end = at + 1
        while True:
            try:
                content = tomllib.loads("".join(lines[at:end]))
                break
            except tomllib.TOMLDecodeError:
                # Only a closing mark can end a value that goes over several lines.
                end += 1
                while end < len(lines) and not any(mark in lines[end - 1] for mark in ('"""', "'''", "]", "}")):
                    end += 1
                if end > len(lines):
                    raise
        yield at, end, content
        at = end


def array_items(text: str) -> tuple[int, list[str], int]:
    """The tables written in an inline array: where the array starts, each table's text, and its end."""
    first = at = text.index("[", text.index("="))
    at, items = at + 1, []
    while text[at] != "]":
        if text[at] == "#":
            at = text.index("\n", at)
        elif text[at] == "{":
            end = at
            while True:
                end = text.index("}", end) + 1
                try:
                    tomllib.loads("item = " + text[at:end])
                    break
                except tomllib.TOMLDecodeError:
                    continue
            items.append(text[at:end])
            at = end
        else:
            at += 1
    return first, items, at + 1


class Document:
    """A document's lines, with the lines of every entry and what is to change about them."""

    def __init__(self, text: str):
        self.lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        self.content = tomllib.loads(text)
        self.variables: dict[str, tuple[int, int]] = {}
        self.searches: list[list[tuple[int, int]]] = []
        self.inline: dict[str, tuple[int, int]] = {}
        self.vars_header: int | None = None
        self.prefix = ""
        self.changed: dict[int, str] = {}
        self.added: dict[int, list[str]] = {}
        self._find_entries()

    def _find_entries(self) -> None:
        table: list[str] = []
        for first, end, content in statements(self.lines):
            if self.lines[first].lstrip().startswith("["):
                table = []
                while content:
                    ((name, content),) = content.items()
                    table.append(name)
                    content = content[0] if isinstance(content, list) else content
                if table == ["searches"]:
                    self.searches.append([])
                elif table == ["vars"]:
                    self.vars_header = end
            if table[:1] == ["searches"]:
                self.searches[-1].append((first, end))
            elif table == ["vars"] and content:
                self.variables[next(iter(content))] = first, end
            elif not table and "searches" in content:
                self.inline["searches"] = first, end
            elif not table and "vars" in content:
                if self._is_closed("".join(self.lines[first:end])):
                    self.inline["vars"] = first, end
                else:
                    self.prefix = "vars."
                    self.variables[next(iter(content["vars"]))] = first, end

    @staticmethod
    def _is_closed(statement: str) -> bool:
        """Whether ``vars`` is an inline table, which takes no further keys, and not a dotted key."""
        names = tomllib.loads(statement)["vars"]
        try:
            tomllib.loads(f"{statement}\nvars.{'x' * (1 + max(map(len, names), default=0))} = 1")
        except tomllib.TOMLDecodeError:
            return True
        return False

    def _replace(self, first: int, end: int, text: str) -> None:
        self.changed |= dict.fromkeys(range(first, end), "")
        self.changed[first] = text

    def set_variables(self, wanted: dict[str, str]) -> None:
        held = self.content.get("vars", {})
        if held == wanted:
            return
        if "vars" in self.inline:
            pairs = ", ".join(f"{toml_text(name)} = {toml_text(value)}" for name, value in wanted.items())
            self._replace(*self.inline["vars"], f"vars = {{ {pairs} }}\n")
            return
        for name, (first, end) in self.variables.items():
            if name not in wanted:
                self._replace(first, end, "")
            elif wanted[name] != held[name]:
                value = toml_text(wanted[name])
                simple = ONE_LINE.fullmatch("".join(self.lines[first:end]))
                self._replace(first, end, simple[1] + value + simple[2] if simple else f"{self.prefix}{toml_text(name)} = {value}\n")
        new = [f"{self.prefix}{toml_text(name)} = {toml_text(value)}\n" for name, value in wanted.items() if name not in held]
        if new:
            ends = [end for _, end in self.variables.values()] or [self.vars_header]
            if ends[-1] is None:
                ends, new = [len(self.lines)], ["\n[vars]\n", *new]
            self.added.setdefault(max(ends), []).extend(new)

    def set_searches(self, wanted: list[tuple[str, str]]) -> None:
        held = [(search["name"], search["query"]) for search in self.content.get("searches", [])]
        if held == wanted:
            return
        kept = in_common(held, wanted)
        if "searches" in self.inline:
            first, end = self.inline["searches"]
            text = "".join(self.lines[first:end])
            start, items, stop = array_items(text)
            stays = {j: items[i] for i, j in kept}
            new = [stays.get(j) or f"{{ name = {toml_text(name)}, query = {toml_text(query)} }}" for j, (name, query) in enumerate(wanted)]
            self._replace(first, end, text[:start] + "[\n" + "".join(f"  {item},\n" for item in new) + "]" + text[stop:])
            return
        for number in set(range(len(held))) - {i for i, _ in kept}:
            previous = None
            for first, end in self.searches[number]:
                # Comments within an entry go with it, unless another table stands there too.
                between = range(previous, first) if previous is not None else range(0)
                if all(not self.lines[i].strip() or self.lines[i].lstrip().startswith("#") for i in between):
                    first = between.start if between else first
                self._replace(first, end, "")
                previous = end
        before = -1
        for i, j in [*kept, (len(held), len(wanted))]:
            new = [search_text(*search) for search in wanted[before + 1 : j]]
            if new:
                place = self.searches[i - 1][-1][1] if i else self.searches[0][0][0] if held else len(self.lines)
                self.added.setdefault(place, []).extend(new)
            before = j

    def text(self) -> str:
        parts: list[str] = []
        for number in range(len(self.lines) + 1):
            new = "".join(self.added.get(number, []))
            if new and parts and not parts[-1].endswith("\n"):
                parts.append("\n")
            parts += [part for part in (new, self.changed.get(number, self.lines[number]) if number < len(self.lines) else "") if part]
        return "".join(parts)


def edit_config(body: str, variables: dict[str, str], searches: list[tuple[str, str]]) -> str:
    """``body`` with exactly these variables and searches.

    Variables whose value stays and a longest common subsequence of the searches keep their
    text. So does every other line: comments, blank lines and other tables. A variable with a new
    value keeps its line's comment where the value is a string on one line.
    """
    mark = MARK if body.startswith(MARK) else ""
    document = Document(body[len(mark) :])
    document.set_variables(variables)
    document.set_searches(searches)
    if not document.changed and not document.added:
        return body
    # A byte-order mark is part of the first line and goes with it.
    return (mark if document.changed.get(0) != "" else "") + document.text()
