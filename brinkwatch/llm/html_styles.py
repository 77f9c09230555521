"""Resolve the CSS cascade of a page's own style sheets for the properties that control text visibility and spacing.

Selectors may use tags, classes and ids, with child and descendant combinators. Rules with other selectors, and rules
inside at-rules such as ``@media``, depend on the user or the device and are ignored.

Selectors are inserted left to right into a trie, and the DOM traversal tracks the prefixes matched by open elements.
An element is tested only against transitions from those prefixes that require one of its own simple selectors.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Set
from typing import NamedTuple

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)\s*+(!\s*important)?"
)
_COMPOUND = r"(?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*+"
_COMBINATOR = r"\s*+>\s*+|\s++"
_SELECTOR = re.compile(rf"{_COMPOUND}(?:(?:{_COMBINATOR}){_COMPOUND})*+")
_SIMPLE_SELECTOR = re.compile(r"\*|[.#]?[\w-]+")

# The simple selectors that match an element: ``*``, its ``tag``, each ``.class`` and its ``#id``.
SimpleSelectors = frozenset[str]


class _CascadePriority(NamedTuple):
    """Sort key for declarations in the cascade. The highest priority takes precedence."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    position: int


def _element_selectors(tag: str, attributes: Mapping[str, str]) -> SimpleSelectors:
    classes = [f".{name}" for name in attributes.get("class", "").split()]
    return frozenset(["*", tag, f"#{attributes.get('id', '')}", *classes])


def _steps(selector: str) -> list[tuple[bool, SimpleSelectors]]:
    """Parse a selector into one step per compound: whether it must be a direct child, and its simple selectors."""
    parts = ["", *re.split(f"({_COMBINATOR})", selector)]
    return [
        (
            ">" in combinator,
            frozenset(
                simple if simple[0] in ".#" else simple.lower()
                for simple in _SIMPLE_SELECTOR.findall(compound)
            ),
        )
        for combinator, compound in zip(parts[::2], parts[1::2])
    ]


def _specificity(selector: str) -> tuple[int, int, int]:
    return (
        selector.count("#"),
        selector.count("."),
        sum(simple[0] not in "*.#" for simple in _SIMPLE_SELECTOR.findall(selector)),
    )


def _declared(block: str) -> dict[tuple[str, bool], str]:
    """Return the last value of each property, tracking ``!important`` and normal declarations separately."""
    return {
        (name, bool(important)): value
        for name, value, important in _DECLARATION.findall(block.lower())
    }


def _unconditional_rules(
    sheet: str,
) -> Iterator[tuple[str, dict[tuple[str, bool], str]]]:
    parts = re.split(r"([{}])", _COMMENT.sub("", sheet))
    depth, prelude = 0, ""
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            depth, prelude = depth + 1, "" if depth else text.rpartition(";")[2]
            continue
        depth = max(0, depth - 1)
        if declarations := _declared(text):
            selectors = (
                selector.strip()
                for selector in re.sub(r"\([^)]*", "(", prelude).split(",")
            )
            yield from (
                (selector, declarations)
                for selector in selectors
                if _SELECTOR.fullmatch(selector)
            )


class StyleResolver:
    """Matches CSS rules during a single traversal that enters and leaves each element. Falsy if there are no rules."""

    def __init__(self, sheets: Iterable[str]) -> None:
        rules = [
            (_steps(selector), selector, declarations)
            for sheet in sheets
            for selector, declarations in _unconditional_rules(sheet)
        ]
        frequencies = Counter(
            simple
            for required in {required for steps, *_ in rules for _, required in steps}
            for simple in required
        )
        # Each selector prefix gets an id, with 0 for the empty prefix. A step is indexed by its rarest simple selector.
        prefix_ids: dict[tuple[int, bool, SimpleSelectors], int] = {}
        self._steps: dict[tuple[bool, str], dict[int, dict[SimpleSelectors, int]]] = (
            defaultdict(lambda: defaultdict(dict))
        )
        self._declared: dict[int, dict[str, tuple[_CascadePriority, str, str]]] = (
            defaultdict(dict)
        )
        self._open = Counter([0])
        for position, (steps, selector, declarations) in enumerate(rules):
            prefix = 0
            for is_child, required in steps:
                transitions = self._steps[is_child, min(required, key=frequencies.get)][
                    prefix
                ]
                prefix = transitions[required] = prefix_ids.setdefault(
                    (prefix, is_child, required), len(prefix_ids) + 1
                )
            for (name, important), value in declarations.items():
                candidate = (
                    _CascadePriority(
                        important, False, _specificity(selector), position
                    ),
                    name,
                    value,
                )
                self._declared[prefix][name] = max(
                    candidate, self._declared[prefix].get(name, candidate)
                )

    def __bool__(self) -> bool:
        return bool(self._steps)

    def enter(
        self, tag: str, attributes: Mapping[str, str], parent_matches: Set[int]
    ) -> Set[int]:
        """Return the selector prefixes this element matches, given its parent's. They stay active until ``leave``."""
        simple_selectors = _element_selectors(tag, attributes)
        matches = {}
        for simple in simple_selectors:
            for is_child, active_prefixes in (
                (False, self._open.keys()),
                (True, parent_matches),
            ):
                if active_prefixes and (
                    transitions := self._steps.get((is_child, simple))
                ):
                    candidates = (
                        step
                        for prefix in transitions.keys() & active_prefixes
                        for step in transitions[prefix].items()
                    )
                    matches |= {
                        next_prefix: None
                        for required, next_prefix in candidates
                        if required <= simple_selectors
                    }
        self._open.update(matches.keys())
        # Return a key view, because intersecting two key views iterates over only the smaller one.
        return matches.keys()

    def leave(self, matches: Set[int]) -> None:
        """Undo ``enter``."""
        for prefix in matches:
            self._open[prefix] -= 1
            if not self._open[prefix]:
                del self._open[prefix]

    def of(self, matches: Set[int], inline_style: str) -> dict[str, str]:
        """Return an element's cascaded property values, given its matched prefixes and its ``style`` attribute."""
        candidates = [
            candidate
            for prefix in matches
            for candidate in self._declared.get(prefix, {}).values()
        ]
        for (name, important), value in _declared(inline_style).items():
            candidates.append((_CascadePriority(important, True, (), 0), name, value))
        return {name: value for _, name, value in sorted(candidates)}
