"""Byte-pair encoding by last-token states on a trie.

The encoding of any string is fixed by the last token of each of its prefixes. A sequence of
tokens is what byte-pair merging yields exactly when merging each pair of neighbours alone
leaves that pair as it is. So the last token of a prefix is the only one of its suffixes in
the vocabulary that is stable beside the last token of what comes before it.

Distinct words are inserted into a trie and visited depth-first, carrying the states of the
current path. A prefix that many words share is therefore encoded once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import inf

# Outcomes remembered for pairs of neighbouring tokens, about 100 MB at most.
MAX_CACHED_PAIRS = 500_000

# The encoding of a prefix: its last token, the state before that token, and its length in ids.
# The empty prefix is EMPTY. Plain tuples, as one is made for every node of the trie.
type State = tuple[str, State | None, int]
EMPTY: State = ("", None, 0)


class PrefixEncoder:
    """Encodes words over a vocabulary of strings.

    ``rank(a, b)`` is the priority of merging two neighbouring tokens (lowest first), infinite
    when they don't merge. ``weight(token)`` is how many ids a token stands for.
    """

    def __init__(self, vocabulary: Iterable[str], rank: Callable[[str, str], float], weight: Callable[[str], int] | None = None) -> None:
        self.vocabulary = frozenset(vocabulary)
        self.rank, self.weight = rank, weight
        # For each start of a token, the tokens that it ends with, longest first. Filled as they are met.
        self._ending: dict[str, tuple[str, ...] | None] = dict.fromkeys(t[: i + 1] for t in self.vocabulary for i in range(len(t)))
        self._stable: dict[tuple[str, str], bool] = {}

    def merge(self, word: str) -> list[str]:
        """The tokens of a short string by plain merging, best pair first, leftmost on ties."""
        parts, rank = list(word), self.rank
        ranks = [rank(a, b) for a, b in pairwise(parts)]
        while ranks and (best := min(ranks)) < inf:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = rank(parts[i], parts[i + 1])
        return parts

    def stable(self, left: str, token: str) -> bool:
        """Whether merging ``left + token`` alone gives these two tokens back."""
        if len(self._stable) > MAX_CACHED_PAIRS:
            self._stable.clear()
        found = self._stable[left, token] = self.merge(left + token) == ([left, token] if left else [token])
        return found

    def extend(self, path: list[State], tail: str) -> State:
        """The state after one more character.

        ``tail`` is the longest end of the prefix that starts a token, and ``path`` holds all
        states before.
        """
        candidates = self._ending[tail]
        if candidates is None:
            candidates = self._ending[tail] = tuple(tail[i:] for i in range(len(tail)) if tail[i:] in self.vocabulary or i == len(tail) - 1)
        for token in candidates:
            before = path[-len(token)]
            known = self._stable.get((before[0], token))
            if known or known is None and self.stable(before[0], token):
                return token, before, before[2] + (self.weight(token) if self.weight else 1)
        raise ValueError(f"no token ends the prefix {tail!r}")

    def end_of(self, text: str) -> str:
        """The longest end of ``text`` that starts a token, or else its last character."""
        while text not in self._ending:
            if len(text) == 1:
                self._ending[text] = None
                break
            text = text[1:]
        return text

    def states(self, words: Iterable[str]) -> Iterator[tuple[str, list[State]]]:
        """Each distinct word with the states of its prefixes, the empty one first.

        The list is reused: read it before the next step.
        """
        trie: dict = {}
        for word in words:
            node = trie
            for c in word:
                if (child := node.get(c)) is None:
                    child = node[c] = {}
                node = child
            node[""] = word
        path = [EMPTY]
        stack = [(1, self.end_of(c), child) for c, child in trie.items() if c]
        while stack:
            depth, tail, node = stack.pop()
            del path[depth:]
            path.append(self.extend(path, tail))
            for c, child in node.items():
                if c:
                    longer = tail + c
                    stack.append((depth + 1, longer if longer in self._ending else self.end_of(longer), child))
                else:
                    yield child, path


def tokens(state: State) -> list[str]:
    """The tokens of a prefix in order."""
    found = []
    while state[1] is not None:
        found.append(state[0])
        state = state[1]
    return found[::-1]


def in_groups(texts: Iterable[str], characters: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about so many characters together: enough to share prefixes, in little memory."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group
