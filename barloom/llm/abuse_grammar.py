"""A grammar for detecting abusive clauses, composed of five small transducers over word classes.

A symbol is a word class with a set of bit flags. Insults and violent words are *cues*. The
negation, reported-speech and target transducers flag each cue based on its context. The threat and
insult transducers turn flagged cues into matches, weighted by their flags. The composed transducer
emits exactly one symbol per cue, in order. The only state carried across clauses is whether a
quotation is open.
"""

from collections.abc import Sequence
from functools import reduce
from math import prod

from barloom.llm.transducers import Arc, Transducer

WORD_CLASSES = range(11)
WORD, INSULT, VIOLENCE, TARGET, NEGATOR, REPORTER, INTENT, STRESS, QUOTE, PAUSE, END = (
    WORD_CLASSES
)
CUES = (INSULT, VIOLENCE)
THREAT = len(WORD_CLASSES)
HARMLESS = len(WORD_CLASSES) + 1

MARKS = NEGATED, REPORTED, AIMED, EMPHATIC = 1, 2, 4, 8
# Prior weight multiplier for each flag, and the bounds on its trained value. Negation and quotation
# are rare in labelled data, and training must not unlearn them.
PRIOR_FACTORS = (0.005, 0.005, 2.0, 1.5)
LEAST_FACTORS = (0.001, 0.001, 2.0, 1.0)
MOST_FACTORS = (0.01, 0.01, 3.0, 1.5)

# Seed lexicon per class in English, German, French and Spanish. More insults are learned from labels.
WORDS_BY_CLASS = {
    INSULT: """idiot idiots moron morons imbecile stupid dumb loser jerk bastard scum pathetic
        worthless dummkopf trottel arschloch abruti connard crétin idiota imbécil estúpido""",
    VIOLENCE: """kill murder stab shoot strangle punch hurt destroy töten umbringen erschießen
        tuer frapper égorger matar golpear apuñalar""",
    TARGET: """you you're your yourself yourselves him her them dich dir euch tu toi te vous tú
        eres usted ustedes""",
    NEGATOR: """not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't
        can't cannot nicht kein keine nie niemals pas jamais nunca jamás""",
    REPORTER: """said says wrote writes called calls claimed shouted quoted reported sagte schrieb
        nannte dit écrit traité dijo escribió llamó""",
    INTENT: "will i'll we'll gonna going should werde werden vais allons voy vamos",
    STRESS: "such total complete utter absolute bloody damn verdammter espèce maldito",
    QUOTE: '" “ ” „ « »',
    PAUSE: ",",
}
LINE_END = "¶"
CLAUSE_ENDS = f".!?;{LINE_END}"

_NEGATION_REACH = 3
_TARGET_REACH = 4
_TARGET_WAIT = 2
_EMPHASIS_REACH = 4


def compile_grammar(factors: Sequence[float]) -> list[list[tuple]]:
    """Build the grammar's transition table by state and word class, given one factor per flag."""
    transducers = (
        build_negation_transducer(),
        build_reported_speech_transducer(),
        build_target_transducer(),
        build_threat_transducer(factors),
        build_insult_transducer(factors),
    )
    return reduce(Transducer.then, transducers).table(
        [(word_class, 0) for word_class in WORD_CLASSES]
    )


def build_negation_transducer() -> Transducer:
    """Flag cues shortly after a negator. A comma or a second negator ends the negation scope."""

    def transition(scope: int, symbol: tuple) -> Arc:
        word_class = symbol[0]
        if word_class in (NEGATOR, PAUSE, END):
            return Arc(
                _NEGATION_REACH if word_class == NEGATOR and not scope else 0, (symbol,)
            )
        if word_class in CUES:
            return Arc(scope, (_set_flag_if(symbol, NEGATED, scope),))
        return Arc(max(scope - 1, 0), (symbol,))

    return Transducer(0, transition)


def build_reported_speech_transducer() -> Transducer:
    """Flag cues after a reporting verb or inside a quotation, which may span multiple clauses."""

    def transition(state: str, symbol: tuple) -> Arc:
        word_class = symbol[0]
        if word_class == (QUOTE if state == "quoted" else END):
            return Arc("own", (symbol,))
        if word_class == QUOTE or word_class == REPORTER and state == "own":
            return Arc("quoted" if word_class == QUOTE else "reported", (symbol,))
        return Arc(
            state,
            (_set_flag_if(symbol, REPORTED, word_class in CUES and state != "own"),),
        )

    return Transducer("own", transition)


def build_target_transducer() -> Transducer:
    """Flag cues near a person. A cue is buffered for a few words, as its target may follow it."""

    def transition(state: tuple, symbol: tuple) -> Arc:
        (scope, buffered, lookahead), word_class = state, symbol[0]
        if word_class in CUES:
            return Arc(
                (scope, (_set_flag_if(symbol, AIMED, scope),), _TARGET_WAIT), buffered
            )
        if word_class == TARGET:
            targeted_cues = (_set_flag_if(cue, AIMED, True) for cue in buffered)
            return Arc((_TARGET_REACH, (), 0), (*targeted_cues, symbol))
        if word_class not in (QUOTE, PAUSE):
            scope = 0 if word_class == END else max(scope - 1, 0)
        if lookahead > 1 and word_class in (WORD, PAUSE):
            return Arc((scope, buffered, lookahead - 1))
        return Arc((scope, (), 0), (*buffered, symbol))

    return Transducer((0, (), 0), transition)


def build_threat_transducer(factors: Sequence[float]) -> Transducer:
    """Match violent words as threats only if targeted; flag them emphatic after an intent word."""

    def transition(scope: int, symbol: tuple) -> Arc:
        if symbol[0] != VIOLENCE:
            return Arc(_next_emphasis_scope(symbol[0], INTENT, scope), (symbol,))
        _, flags = _set_flag_if(symbol, EMPHATIC, scope)
        if flags & AIMED:
            return Arc(scope, ((THREAT, flags),), _weight_for_flags(flags, factors))
        return Arc(scope, ((HARMLESS, flags),), 0.0)

    return Transducer(0, transition)


def build_insult_transducer(factors: Sequence[float]) -> Transducer:
    """Weight insults, flagging them emphatic after an intensifier, and emit only matches."""

    def transition(scope: int, symbol: tuple) -> Arc:
        if symbol[0] == INSULT:
            match = _set_flag_if(symbol, EMPHATIC, scope)
            return Arc(scope, (match,), _weight_for_flags(match[1], factors))
        output = (symbol,) if symbol[0] in (THREAT, HARMLESS) else ()
        return Arc(_next_emphasis_scope(symbol[0], STRESS, scope), output)

    return Transducer(0, transition)


def _set_flag_if(symbol: tuple, flag: int, condition: int) -> tuple:
    return (symbol[0], symbol[1] | flag) if condition else symbol


def _next_emphasis_scope(word_class: int, trigger: int, scope: int) -> int:
    if word_class == trigger:
        return _EMPHASIS_REACH
    return 0 if word_class in (PAUSE, END) else max(scope - 1, 0)


def _weight_for_flags(flags: int, factors: Sequence[float]) -> float:
    return prod(factor for flag, factor in zip(MARKS, factors) if flags & flag)
