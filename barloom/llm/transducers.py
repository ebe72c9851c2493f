"""Deterministic weighted finite-state transducers and their composition.

See Mohri, "Finite-State Transducers in Language and Speech Processing" (1997). Weights are
multiplied along a path.
"""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with its destination state, output symbols and weight."""

    state: Hashable
    output: tuple = ()
    weight: float = 1.0


class Transducer(NamedTuple):
    """A start state and a transition function mapping a state and an input symbol to an arc."""

    start: Hashable
    follow: Callable[[Hashable, Hashable], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def transition(states: tuple, symbol: Hashable) -> Arc:
            next_state, intermediate_symbols, weight = self.follow(states[0], symbol)
            other_state, output = states[1], ()
            for intermediate in intermediate_symbols:
                other_state, other_output, other_weight = other.follow(
                    other_state, intermediate
                )
                output = output + other_output
                weight = weight * other_weight
            return Arc((next_state, other_state), output, weight)

        return Transducer((self.start, other.start), transition)

    def table(self, alphabet: Sequence[Hashable]) -> list[list[tuple]]:
        """Build the ``[state][symbol]`` transition table of reachable states, with start state 0."""
        state_ids = {self.start: 0}
        states = [self.start]
        rows = []
        for state in states:
            arcs = [self.follow(state, symbol) for symbol in alphabet]
            for arc in arcs:
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            rows.append(
                [(state_ids[arc.state], arc.output, arc.weight) for arc in arcs]
            )
        return rows
