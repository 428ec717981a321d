"""Traverse nested tagged values in Python tasks, at depths that column expressions cannot handle."""

import json
import re
from collections.abc import Iterator

from tablework.functions.tagged import NUMBER, SET_TAGS

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])')
_BASE64 = re.compile(r"[A-Za-z0-9+/]*+={0,2}")


def load(text: str | None) -> object:
    """Parse strict JSON of any nesting depth, returning None if it is invalid."""
    try:
        try:
            return _load_shallow(text)
        except RecursionError:
            return _load_by_levels(text)
    except (TypeError, ValueError, IndexError):
        return None


def leaves(name: str, text: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield the path, tag and text of each leaf of an attribute, skipping untagged values."""
    stack = [(name, load(text))]
    while stack:
        path, value = stack.pop()
        match _tag_and_content(value):
            case "M", dict(members):
                stack += ((f"{path}/{key}", member) for key, member in members.items())
            case "L", list(elements):
                stack += (
                    (f"{path}/{i}", element) for i, element in enumerate(elements, 1)
                )
            case "BS", list(members):
                stack += (
                    (f"{path}/{i}", {"B": member})
                    for i, member in enumerate(members, 1)
                )
            case "BOOL", bool(flag):
                yield _replace_lone_surrogates(path), "BOOL", json.dumps(flag)
            case tag, str(content) if tag != "NULL":
                yield _replace_lone_surrogates(path), _replace_lone_surrogates(
                    tag
                ), _replace_lone_surrogates(content)
            case tag, _:
                yield _replace_lone_surrogates(path), _replace_lone_surrogates(
                    tag
                ), None


def traced_leaves(
    name: str, text: str
) -> Iterator[tuple[str, str, str | None, str | None]]:
    """Yield each leaf's path, tag path from the root, own tag and string value.

    The members of a set share the set's path. Empty lists, maps and sets count as leaves, as do
    untagged values.
    """
    stack = [(name, "", load(text))]
    while stack:
        path, parent_tag_path, value = stack.pop()
        tag, content = _tag_and_content(value) or (None, None)
        tag_path = "/".join(filter(None, (parent_tag_path, tag)))
        if tag == "M" and isinstance(content, dict) and content:
            stack += (
                (f"{path}/{key}", tag_path, child) for key, child in content.items()
            )
        elif tag == "L" and isinstance(content, list) and content:
            stack += (
                (f"{path}/{i}", tag_path, child) for i, child in enumerate(content, 1)
            )
        else:
            is_set = tag in SET_TAGS and isinstance(content, list) and content
            for member in content if is_set else [content]:
                leaf = path, tag_path, tag, member
                yield tuple(
                    _replace_lone_surrogates(part) if isinstance(part, str) else None
                    for part in leaf
                )


def stored_size(text: str) -> int | None:
    """Return a value's size in bytes in a key-value store, or None if any part is unrecognized."""
    size, stack = 0, [load(text)]
    while stack:
        match _tag_and_content(stack.pop()):
            case "S", str(content):
                size += len(content.encode(errors="replace"))
            case "N", str(content) if re.fullmatch(NUMBER, content):
                size += 1 + (len(re.sub("[-.]", "", content).strip("0")) + 1) // 2
            case "B", str(content) if (
                _BASE64.fullmatch(content) and len(content) % 4 == 0
            ):
                size += len(content.rstrip("=")) * 3 // 4
            case ("BOOL", bool()) | ("NULL", True):
                size += 1
            case "BS", list(members):
                stack += ({"B": member} for member in members)
            case "L", list(elements):
                size += 3 + len(elements)
                stack += elements
            case "M", dict(members):
                size += (
                    3 + len(members) + len("".join(members).encode(errors="replace"))
                )
                stack += members.values()
            case _:
                return None
    return size


def _tag_and_content(value: object) -> tuple[str, object] | None:
    return (
        next(iter(value.items()))
        if isinstance(value, dict) and len(value) == 1
        else None
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _load_shallow(text: str) -> object:
    # Unlike int, float accepts any number of digits. Using int for constants rejects NaN and Infinity.
    return json.loads(text, parse_int=float, parse_constant=int)


def _load_by_levels(text: str) -> object:
    """Parse each array and object separately, substituting ``[n]`` for its n-th nested container."""

    def parse_container(tokens: list[str], children: list) -> list | dict:
        container = _load_shallow("".join(tokens))
        for key, value in (
            container.items() if isinstance(container, dict) else enumerate(container)
        ):
            container[key] = (
                children[int(value[0])] if isinstance(value, list) else value
            )
        return container

    stack: list[tuple[list[str], list]] = [([], [])]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}"):
            value = parse_container(*stack.pop())
            tokens, children = stack[-1]
            tokens.append(f"[{len(children)}]")
            children.append(value)
    ((tokens, children),) = stack
    (value,) = parse_container(["[", *tokens, "]"], children)
    return value
