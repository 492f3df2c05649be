"""License detection using marked-up templates compiled to word-level automata.

The markup follows that of the SPDX license list:

- `<<beginOptional>>` and `<<endOptional>>` enclose optional text. They may be nested.
- `<<var;name="holder";words="1,12">>` matches any 1 to 12 words.
- `<<var;name="work";match="the Software|the Materials">>` matches one of the alternatives.

All other text is mandatory and must match word for word, ignoring only ASCII case, whitespace and
ASCII punctuation.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagemirror.llm.arrays import is_run_start, list_array, offsets_to_row_indices
from pagemirror.llm.frames import make_text_udf, with_struct_fields
from pagemirror.llm.license_templates import MENTIONS, NOTICES, Template
from pagemirror.llm.text import ALPHANUMERIC, Words, text_or_empty

_SCHEMA = (
    "n_words bigint, matches array<struct<"
    "template int, label string, start bigint, end bigint, n_mandatory int>>"
)
_SLICE_BYTES = 2**22

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)

# Sentinel symbols outside the vocabulary ids. The first two occur in encoded texts; the last two
# label wildcard and epsilon transitions.
_OTHER_WORD = -1
_END_OF_TEXT = -2
_ANY_WORD = -3
_NO_WORD = -4


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = MENTIONS + NOTICES
) -> DataFrame:
    """Match `templates` against each text and add the `n_words` and `matches` columns.

    Each match holds the template's index and `label`, zero-based `start` and exclusive `end` word
    offsets, and `n_mandatory`, the minimum number of literal words the template requires. Only the
    longest match per template and start is kept. Matches may overlap and are sorted by start, then
    template. Null or empty texts have no words and no matches. Invalid markup raises a ValueError
    before any row is read.
    """
    vocabulary: dict[bytes, int] = {}
    automata = [Automaton(template, vocabulary) for template in templates]
    scan_udf = make_text_udf(
        partial(_scan, automata, list(vocabulary)), _SCHEMA, _SLICE_BYTES
    )
    return with_struct_fields(docs, scan_udf(text_or_empty()))


class Automaton:
    """An NFA compiled from a template. All `edges` lead forward, and the last state accepts."""

    def __init__(self, template: Template, vocabulary: dict[bytes, int]):
        self.label = template.label
        self.edges: list[list[tuple[int, int]]] = [[]]
        self._vocabulary = vocabulary
        optional_stack = []
        for i, part in enumerate(_TAG.split(template.markup)):
            if i % 2 == 0:
                self._add_wording(part)
            elif part == "beginOptional":
                optional_stack.append(self._last)
            elif part == "endOptional" and optional_stack:
                self._join([optional_stack.pop()])
            elif part.startswith("var;"):
                self._add_variable(dict(re.findall(r'(\w+)="([^"]*)"', part)))
            else:
                raise ValueError(f"{self.label}: unexpected <<{part}>>")
        if optional_stack:
            raise ValueError(f"{self.label}: an optional region is never closed")
        self.n_mandatory = self._fewest_fixed_words()
        if not self.n_mandatory:
            raise ValueError(f"{self.label}: no wording is mandatory")

    def matches(self, symbols: np.ndarray, known_positions: np.ndarray) -> np.ndarray:
        """Return match starts and ends as a two-row array, vectorized over candidates per state.

        Candidates start only at `known_positions`, the positions of in-vocabulary words, unless
        the template can begin with a wildcard.
        """
        first_symbols = self._first_symbols(0)
        if _ANY_WORD in first_symbols:
            starts = np.flatnonzero(symbols != _END_OF_TEXT)
        else:
            starts = known_positions[
                np.isin(symbols[known_positions], list(first_symbols))
            ]
        pending = defaultdict(list, {0: [np.stack([starts, starts])]})
        for state, edges in enumerate(self.edges[:-1]):
            if state not in pending:
                continue
            attempts = _deduplicate_attempts(pending.pop(state))
            lookahead = symbols[attempts[1]]
            for symbol, target in edges:
                mask = (
                    lookahead != _END_OF_TEXT
                    if symbol == _ANY_WORD
                    else lookahead == symbol
                )
                advanced = (
                    attempts if symbol == _NO_WORD else attempts[:, mask] + [[0], [1]]
                )
                if advanced.size:
                    pending[target].append(advanced)
        longest_first = _deduplicate_attempts(pending[self._last])[:, ::-1]
        return longest_first[:, is_run_start(longest_first[0])]

    @property
    def _last(self) -> int:
        return len(self.edges) - 1

    def _add_state(self, symbol: int, source: int) -> None:
        self.edges[source].append((symbol, len(self.edges)))
        self.edges.append([])

    def _join(self, sources: Sequence[int]) -> None:
        """Add an epsilon transition from each of `sources` to the last state."""
        for source in sources:
            if source != self._last:
                self.edges[source].append((_NO_WORD, self._last))

    def _add_wording(self, text: str) -> None:
        for word in _WORD.findall(text.encode().lower()):
            self._add_state(
                self._vocabulary.setdefault(word, len(self._vocabulary)), self._last
            )

    def _add_variable(self, attributes: dict[str, str]) -> None:
        entry_state = self._last
        if bounds := re.fullmatch(r"(\d+),(\d+)", attributes.get("words", "")):
            for _ in range(int(bounds[2])):
                self._add_state(_ANY_WORD, self._last)
            self._join(range(entry_state + int(bounds[1]), self._last))
        elif re.fullmatch(r"[^*+?\\()\[\]{}]+", attributes.get("match", "")):
            exit_states = []
            for alternative in attributes["match"].split("|"):
                self._add_state(_NO_WORD, entry_state)
                self._add_wording(alternative)
                exit_states.append(self._last)
            self._join(exit_states)
        else:
            raise ValueError(
                f"{self.label}: a variable needs a range of words or plain wordings"
            )

    def _first_symbols(self, state: int) -> set[int]:
        symbols = set()
        for symbol, target in self.edges[state]:
            symbols |= self._first_symbols(target) if symbol == _NO_WORD else {symbol}
        return symbols

    def _fewest_fixed_words(self) -> int:
        min_words = [0] * len(self.edges)
        for state in reversed(range(self._last)):
            min_words[state] = min(
                (sym >= 0) + min_words[dst] for sym, dst in self.edges[state]
            )
        return min_words[0]


def _deduplicate_attempts(attempts: list[np.ndarray]) -> np.ndarray:
    """Return the distinct (start, position) columns in ascending order."""
    combined = np.hstack([np.empty((2, 0), np.int64), *attempts])
    return np.stack(np.divmod(np.unique(combined[0] << 32 | combined[1]), 2**32))


def _scan(
    automata: list[Automaton], vocabulary: list[bytes], texts: pa.Array
) -> pa.StructArray:
    words = Words(pc.ascii_lower(texts), ALPHANUMERIC)
    word_ids = pc.index_in(words.to_arrow(), pa.array(vocabulary, pa.large_binary()))
    symbols = np.insert(
        word_ids.fill_null(_OTHER_WORD).to_numpy(), words.offsets[1:], _END_OF_TEXT
    )
    offsets = words.offsets + np.arange(len(texts) + 1)
    known_positions = np.flatnonzero(symbols >= 0)

    spans = [np.empty((3, 0), np.int64)]
    spans += [
        np.insert(a.matches(symbols, known_positions), 2, i, axis=0)
        for i, a in enumerate(automata)
    ]
    spans = np.hstack(spans)
    starts, ends, template_ids = spans[:, np.argsort(spans[0], kind="stable")]
    match_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[offsets_to_row_indices(match_offsets)]
    matches = {
        "template": pa.array(template_ids, pa.int32()),
        "label": pa.array([a.label for a in automata], pa.string()).take(template_ids),
        "start": starts - text_starts,
        "end": ends - text_starts,
        "n_mandatory": pa.array([a.n_mandatory for a in automata], pa.int32()).take(
            template_ids
        ),
    }
    match_lists = list_array(match_offsets, pa.record_batch(matches).to_struct_array())
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), match_lists], ["n_words", "matches"]
    )
