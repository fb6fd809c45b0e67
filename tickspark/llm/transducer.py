"""A SentencePiece BPE vocabulary compiled into a deterministic finite-state transducer that counts tokens.

A state is the pending text: input that has been consumed but whose tokenization is not final yet.
A transition consumes one character and outputs the number of tokens it finalizes. The state space
is too large to enumerate, so transitions are compiled lazily on first use.

Compilation relies on one property of BPE: splitting a text at a token boundary and tokenizing the
two sides separately gives the same tokens as tokenizing the whole text.
"""

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import sentencepiece

# SentencePiece encodes spaces as this marker and treats the marker in its input as a space.
_SPACE_MARK = "▁"
_MAX_STATES = 300_000
_SPLIT_CACHE_SIZE = 2**17
_PROBE_TEXT = "  Ａ  ﬁne\tprobe, unbelievably naïve:\n語 🜁 <s> 1234 "


class StateMap(NamedTuple):
    """A text chunk's mapping from any entry state to an exit state and an emitted token count.

    All states converge at a synchronization point: a boundary between two characters that are never
    adjacent in a token. `head` is the text before the first such point, and is the only part that
    depends on the entry state. `tokens` and `exit` are the token count and exit state of the
    remainder. `exit` is None if the chunk has no synchronization point.
    """

    head: str
    tokens: int
    exit: str | None


class _State(dict):
    """Maps a character to the next state and the number of tokens emitted."""

    __slots__ = ("machine", "pending")

    def __missing__(self, character: str) -> tuple["_State", int]:
        transition = self[character] = self.machine.compile_transition(
            self.pending, character
        )
        return transition


class Transducer:
    """BPE token counter that merges pieces by descending score, with byte fallback for unknown characters."""

    def __init__(self, scores: Mapping[str, float], max_states: int = _MAX_STATES):
        self._scores = scores
        self._max_states = max_states
        self._unfinished = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._neighbours = {pair for piece in scores for pair in pairwise(piece)}
        self._states: dict[str, _State] = {}
        self._first_cut = lru_cache(_SPLIT_CACHE_SIZE)(
            lambda text: len(self._merged(text)[0])
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in a complete text."""
        return self.total(self.state_map(text, is_first=True)) if text else 0

    def state_map(self, chunk: str, is_first: bool) -> StateMap:
        """Build a chunk's state map. The first chunk of a text has a known entry state: a prepended space."""
        chunk = chunk.replace(_SPACE_MARK, " ")
        if is_first:
            return StateMap("", *self._run(" ", chunk))
        for boundary, pair in enumerate(pairwise(chunk), start=1):
            if pair not in self._neighbours:
                return StateMap(chunk[:boundary], *self._run("", chunk[boundary:]))
        return StateMap(chunk, 0, None)

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two adjacent chunks. This operation is associative."""
        if first.exit is None:
            return second._replace(head=first.head + second.head)
        token_count, pending = self._run(first.exit, second.head)
        prefix_map = StateMap(first.head, first.tokens + token_count, pending)
        if second.exit is None:
            return prefix_map
        return StateMap(first.head, self.total(prefix_map) + second.tokens, second.exit)

    def total(self, prefix_map: StateMap) -> int:
        """Return the token count of a text that ends after `prefix_map`, including its pending text."""
        return prefix_map.tokens + sum(map(self._cost, self._merged(prefix_map.exit)))

    def compile_transition(self, pending: str, character: str) -> tuple[_State, int]:
        """Return the next state and the number of leading tokens that no further input can change.

        Any continuation has a token boundary at the end of the text or at the start of an incomplete
        piece. The first token is final if it is the same for the prefixes ending at all these boundaries.
        """
        text, emitted = pending + character, 0
        while text and text not in self._unfinished:
            token_end = self._first_cut(text)
            boundaries = (
                boundary
                for boundary in range(1, len(text))
                if text[boundary:] in self._unfinished
            )
            if any(
                boundary < token_end or self._first_cut(text[:boundary]) != token_end
                for boundary in boundaries
            ):
                break
            emitted += self._cost(text[:token_end])
            text = text[token_end:]
        return self._state(text), emitted

    def _run(self, pending: str, text: str) -> tuple[int, str]:
        state, token_count = self._state(pending), 0
        for character in text:
            state, emitted = state[character]
            token_count += emitted
        return token_count, state.pending

    def _state(self, pending: str) -> _State:
        state = self._states.get(pending)
        if state is None:
            if len(self._states) >= self._max_states:
                self._forget_states()
            state = self._states[pending] = _State()
            state.machine, state.pending = self, pending
        return state

    def _forget_states(self) -> None:
        """Clear the state cache to bound memory use. Transitions are recompiled on demand."""
        for state in self._states.values():
            state.clear()
        self._states.clear()

    def _cost(self, piece: str) -> int:
        return 1 if piece in self._scores else len(piece.encode())

    def _merged(self, text: str) -> list[str]:
        """Run standard BPE on a state's short text, merging the highest-scoring pair first (leftmost on ties)."""
        pieces, get_score = list(text), self._scores.get
        scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(pieces)
        ]
        while scores and (best_score := max(scores)) > -math.inf:
            index = scores.index(best_score)
            pieces[index] += pieces.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    pieces[index - 1] + pieces[index], -math.inf
                )
            if index < len(scores):
                scores[index] = get_score(pieces[index] + pieces[index + 1], -math.inf)
        return pieces


@cache
def compiled(model: bytes) -> Transducer:
    """Build the transducer for a serialized model, cached per process so that tasks share its transitions.

    Raises ValueError unless the model is BPE with byte fallback and no text normalization.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): processor.get_score(
            piece_id
        )
        for piece_id in range(processor.get_piece_size())
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    transducer = Transducer(scores)
    preserves_text = (
        processor.normalize(_PROBE_TEXT).replace(_SPACE_MARK, " ") == " " + _PROBE_TEXT
    )
    if not preserves_text or transducer.count(_PROBE_TEXT) != len(
        processor.encode(_PROBE_TEXT)
    ):
        raise ValueError(
            "only BPE models with byte fallback and without normalization can be compiled"
        )
    return transducer
