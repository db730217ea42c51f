"""Fuzzy matching of words against a lexicon.

Terms are stored in a trie, and each word is run through the intersection of that trie with the terms' Levenshtein
automata. A state is the set of trie nodes reachable from the input so far, each with its edit count. States are built
lazily and cached, so matching costs one lookup per character, and most words are rejected after a few characters.
"""

import re
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

# A term ending in this wildcard is a stem: it matches any word with that prefix or a misspelling of it.
STEM_WILDCARD = "*"

# An alphanumeric token, including any embedded symbols used to obfuscate letters.
WORD = re.compile(r"\$?[^\W_]+(?:[@$!*]+[^\W_]+)*")
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")

# Intra-word separators: underscore, soft hyphen, zero-width characters and hyphen.
_JOINER = "[_\u00ad\u200b\u200c\u200d\u2060\ufeff-]"
# A word spelled out letter by letter or split by those separators, and a cheaper prefilter with no false negatives.
SPLIT_WORD = re.compile(
    rf"(?<![^\W_])[^\W_](?:(?:[ .][^\W_](?![^\W_])){{3,}}|[^\W_]*+(?:{_JOINER}++[^\W_]++)+)"
)
SPLIT_WORD_PREFILTER = rf"(?:[ .][^ .]){{3}}|{_JOINER}"
# Maps Cyrillic and Greek homoglyphs and the dotless i to their Latin lookalikes.
_HOMOGLYPH_MAP = str.maketrans(
    "авекмнорстухѕіј" + "αβεικνορτυ" + "ı", "abekmhopctyxsij" + "abeikvoptu" + "i"
)
_NON_ALPHANUMERIC = re.compile(r"[\W_]+")


def normalize(word: str) -> str:
    """Lowercase a word, decode leetspeak and collapse runs of three or more identical characters to one."""
    word = word.lower()
    return _REPEATED_CHARS.sub(
        r"\1",
        word if word.isalpha() or word.isdigit() else word.translate(_LEETSPEAK_MAP),
    )


def deobfuscate(word: str) -> str:
    """Strip accents and separators, map full-width letters, styled letters and homoglyphs to Latin, then normalize."""
    return normalize(
        _NON_ALPHANUMERIC.sub("", unicodedata.normalize("NFKD", word))
        .lower()
        .translate(_HOMOGLYPH_MAP)
    )


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms must match exactly, as they resemble ordinary words."""
    length = len(term.removesuffix(STEM_WILDCARD))
    return 0 if length < 5 else 1 if length < 9 else 2


class Match(NamedTuple):
    """The closest lexicon term to a word, with its edit distance."""

    edits: int
    term: str


def _select_best_match(matches: Iterable[Match | None]) -> Match | None:
    """Return the match with the fewest edits among those within their term's edit limit.

    Ties are broken by preferring whole terms, then longer stems, then lexicographic order.
    """

    def sort_key(match: Match) -> tuple[int, bool, int, str]:
        is_stem = match.term.endswith(STEM_WILDCARD)
        return match.edits, is_stem, -len(match.term) if is_stem else 0, match.term

    valid_matches = (
        match for match in matches if match and match.edits <= allowed_edits(match.term)
    )
    return min(valid_matches, key=sort_key, default=None)


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    stem: str | None = None
    # The maximum edit distance allowed by any term in this node's subtree.
    max_edits: int = 0


class _MatchState(NamedTuple):
    node: _Node
    edits: int
    # The character required next to complete a pending transposition.
    owed: str = ""


@dataclass(eq=False)
class _State:
    positions: frozenset[_MatchState]
    match: Match | None
    stem: Match | None
    following: dict[str, "_State"] = field(default_factory=dict)


class Matcher:
    """Matches normalized words to lexicon terms within a bounded edit distance.

    An edit is an insertion, deletion, substitution or adjacent transposition at any position in a term or stem.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        root = _Node()
        for term in terms:
            node, is_stem = root, term.endswith(STEM_WILDCARD)
            root.max_edits = max(root.max_edits, allowed_edits(term))
            for char in normalize(term.removesuffix(STEM_WILDCARD)):
                node = node.children.setdefault(char, _Node())
                node.max_edits = max(node.max_edits, allowed_edits(term))
            node.stem, node.term = (term, node.term) if is_stem else (node.stem, term)
        self._states: dict[frozenset[_MatchState], _State] = {}
        self._start = self._state([_MatchState(root, 0)])

    def _state(self, frontier: list[_MatchState]) -> _State:
        """Get or create the state for the epsilon closure of `frontier`, which follows deletions of term characters."""
        positions = set()
        while frontier:
            node, edits, pending_char = position = frontier.pop()
            if edits <= node.max_edits and position not in positions:
                positions.add(position)
                if edits < node.max_edits and not pending_char:
                    frontier.extend(
                        _MatchState(child, edits + 1)
                        for child in node.children.values()
                    )
        key = frozenset(positions)
        if key not in self._states:
            term_match = _select_best_match(
                Match(edits, node.term)
                for node, edits, pending_char in key
                if node.term and not pending_char
            )
            stem_match = _select_best_match(
                Match(edits, node.stem)
                for node, edits, pending_char in key
                if node.stem and not pending_char
            )
            self._states[key] = _State(key, term_match, stem_match)
        return self._states[key]

    def _step(self, state: _State, char: str) -> _State:
        next_positions = []
        for node, edits, pending_char in state.positions:
            if pending_char == char:
                next_positions.append(_MatchState(node, edits))
            if not pending_char and char in node.children:
                next_positions.append(_MatchState(node.children[char], edits))
            if not pending_char and edits < node.max_edits:
                next_positions.append(_MatchState(node, edits + 1))
                for skipped_char, child in node.children.items():
                    next_positions.append(_MatchState(child, edits + 1))
                    if char in child.children:
                        next_positions.append(
                            _MatchState(child.children[char], edits + 1, skipped_char)
                        )
        state.following[char] = self._state(next_positions)
        return state.following[char]

    def match(self, word: str) -> Match | None:
        """Return the exact match, falling back to the longest matching stem, then the closest fuzzy match, then None."""
        state, best_stem = self._start, None
        for char in word:
            state = state.following.get(char) or self._step(state, char)
            if not state.positions:
                return best_stem
            if state.stem:
                best_stem = _select_best_match([best_stem, state.stem])
        return (
            _select_best_match([best_stem, state.match]) if best_stem else state.match
        )
