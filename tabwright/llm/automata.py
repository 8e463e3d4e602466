"""Probabilistic automata, inferred from examples by merging states (ALERGIA).

See Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging
method", 1994.
"""

import math
from collections import Counter
from collections.abc import Iterable

# Transitions per state, start state first: {character: (next state, log2 probability)}.
Automaton = list[dict[str, tuple[int, float]]]

# End-of-string sentinel, used in place of a character.
END = ""


class _PrefixTreeState:
    """A prefix tree state with a transition count and target state for each character."""

    def __init__(self):
        self.visits = 0
        self.counts: Counter[str] = Counter()
        self.children: dict[str, _PrefixTreeState] = {}


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Infer an automaton from example strings. A smaller ``significance`` merges more states.

    Prefix tree states are processed one at a time, most visited first. Each is merged into an
    existing automaton state that passes the Hoeffding compatibility test, or added as a new state.
    """
    root = _build_prefix_tree(sorted(examples))
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    while frontier := [
        (child, parent, char)
        for parent in state_ids
        for char, child in parent.children.items()
        if child not in state_ids
    ]:
        state, parent, char = max(frontier, key=lambda edge: edge[0].visits)
        candidates = sorted(state_ids, key=lambda s: -s.visits)
        merge_target = next(
            (s for s in candidates if _are_compatible(s, state, tolerance)), None
        )
        if merge_target is None:
            state_ids[state] = len(state_ids)
        else:
            parent.children[char] = merge_target
            _merge_subtree(merge_target, state)
    return [
        {
            char: (
                state_ids[state.children.get(char, root)],
                math.log2(count / state.visits),
            )
            for char, count in state.counts.items()
        }
        for state in state_ids
    ]


def log_likelihood(automaton: Automaton, text: str) -> float:
    """Return the log2 probability that the automaton generates exactly ``text``."""
    state, total = 0, 0.0
    for char in (*text, END):
        if char not in automaton[state]:
            return -math.inf
        state, log_prob = automaton[state][char]
        total += log_prob
    return total


def _build_prefix_tree(examples: Iterable[str]) -> _PrefixTreeState:
    root = _PrefixTreeState()
    for example in examples:
        state = root
        for char in (*example, END):
            state.visits += 1
            state.counts[char] += 1
            if char != END:
                state = state.children.get(char) or state.children.setdefault(
                    char, _PrefixTreeState()
                )
    return root


def _are_compatible(
    state: _PrefixTreeState, subtree: _PrefixTreeState, tolerance: float
) -> bool:
    """Return whether two states and their corresponding descendants pass the Hoeffding test."""
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        bound = tolerance * (left.visits**-0.5 + right.visits**-0.5)
        for char in left.counts.keys() | right.counts.keys():
            if (
                abs(left.counts[char] / left.visits - right.counts[char] / right.visits)
                > bound
            ):
                return False
        # Prune children with so few visits that the bound exceeds 1: no descendant test can fail.
        stack += [
            (left.children[char], child)
            for char, child in right.children.items()
            if char in left.children and child.visits > tolerance**2
        ]
    return True


def _merge_subtree(state: _PrefixTreeState, subtree: _PrefixTreeState) -> None:
    """Merge a subtree's counts into the corresponding states reachable from ``state``."""
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for char, child in source.children.items():
            if target.children.setdefault(char, child) is not child:
                stack.append((target.children[char], child))
