"""A weighted finite-state grammar for scoring abusive clauses.

The input is a text encoded as a sequence of token kinds. Three transducers annotate the context (reported speech,
negation, target), and two more score each clause at its end by its strongest insult and threat. Their composition is
compiled into a single transition table, so scoring takes one lookup per token.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple


class TokenKind(IntEnum):
    """Word and punctuation classes. ``PAUSE`` ends a clause; ``BREAK`` also ends the line and any open quotation."""

    OTHER, INSULT, THREAT, TARGET, NEGATION, REPORTING, QUOTE, PAUSE, BREAK = range(9)


class Symbol(NamedTuple):
    """A token kind with the context flags set by upstream transducers."""

    kind: TokenKind
    reported: bool = False
    negated: bool = False
    aimed: bool = False

    @property
    def ends_clause(self) -> bool:
        """Whether this token ends a clause."""
        return self.kind in (TokenKind.PAUSE, TokenKind.BREAK)


# Clause weights, keyed by whether the clause targets someone, and multipliers for each mitigating context.
INSULT_WEIGHTS = {True: 1.0, False: 0.6}
THREAT_WEIGHTS = {True: 1.5, False: 0.0}
NEGATION_FACTOR = 0.1
REPORTED_SPEECH_FACTOR = 0.1
NEGATION_WINDOW = 3

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: ``arc(state, symbol)`` returns the next state, the output and a weight."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def compose(self, downstream: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``downstream``. Weights are summed along a path."""

        def arc(state: tuple, symbol: Symbol) -> Arc:
            upstream_state, intermediate, upstream_weight = self.arc(state[0], symbol)
            downstream_state, output, downstream_weight = downstream.arc(
                state[1], intermediate
            )
            return (
                (upstream_state, downstream_state),
                output,
                upstream_weight + downstream_weight,
            )

        return Transducer((self.start, downstream.start), arc)

    def table(self) -> list[list[tuple[int, float]]]:
        """Build a table of (next state, weight) by reachable state and token kind. State 0 is the start state."""
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        for state in states:
            arcs = [self.arc(state, Symbol(kind)) for kind in TokenKind]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            rows.append(
                [(state_ids[next_state], weight) for next_state, _, weight in arcs]
            )
        return rows


def _mark_reported_speech(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Flag tokens that are inside quotation marks or follow a reporting verb in the same clause."""
    quoted, attributed = state
    output = symbol._replace(reported=quoted or attributed)
    quoted = symbol.kind != TokenKind.BREAK and quoted != (
        symbol.kind == TokenKind.QUOTE
    )
    attributed = not symbol.ends_clause and (
        attributed or symbol.kind == TokenKind.REPORTING
    )
    return (quoted, attributed), output, 0.0


def _mark_negation(reach: int, symbol: Symbol) -> Arc:
    """Flag the first insult or threat within ``NEGATION_WINDOW`` tokens after a negation."""
    abusive = symbol.kind in (TokenKind.INSULT, TokenKind.THREAT)
    output = symbol._replace(negated=abusive and reach > 0)
    if symbol.kind == TokenKind.NEGATION:
        return NEGATION_WINDOW, output, 0.0
    return 0 if abusive or symbol.ends_clause else max(reach - 1, 0), output, 0.0


def _mark_target(addressed: bool, symbol: Symbol) -> Arc:
    """Flag the final token of a clause that addresses someone."""
    if symbol.ends_clause:
        return False, symbol._replace(aimed=addressed), 0.0
    return addressed or symbol.kind == TokenKind.TARGET, symbol, 0.0


def _build_abuse_transducer(kind: TokenKind, weights: dict[bool, float]) -> Transducer:
    """Build a transducer that scores each clause, at its end, by its least mitigated token of the given kind."""

    def arc(max_severity: float, symbol: Symbol) -> Arc:
        if symbol.ends_clause:
            return 0.0, symbol, max_severity * weights[symbol.aimed]
        severity = (NEGATION_FACTOR if symbol.negated else 1.0) * (
            REPORTED_SPEECH_FACTOR if symbol.reported else 1.0
        )
        return (
            max(max_severity, severity) if symbol.kind == kind else max_severity,
            symbol,
            0.0,
        )

    return Transducer(0.0, arc)


CASCADE = (
    Transducer((False, False), _mark_reported_speech),
    Transducer(0, _mark_negation),
    Transducer(False, _mark_target),
    _build_abuse_transducer(TokenKind.INSULT, INSULT_WEIGHTS),
    _build_abuse_transducer(TokenKind.THREAT, THREAT_WEIGHTS),
)


@cache
def _compile_cascade() -> list[list[tuple[int, float]]]:
    return reduce(Transducer.compose, CASCADE).table()


def clause_weights(kinds: Iterable[int]) -> list[float]:
    """Return the weight of each abusive clause in a sequence of token kinds that ends in ``BREAK``."""
    transitions = _compile_cascade()
    state = 0
    weights = []
    for kind in kinds:
        state, weight = transitions[state][kind]
        if weight:
            weights.append(weight)
    return weights
