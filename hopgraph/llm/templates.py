"""Convert texts to template windows: lower-cased tokens, with a placeholder for each number, unit and name."""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopgraph.llm.batches import (
    to_code_points,
    map_characters,
    lengths_to_offsets,
    offsets_to_segment_ids,
    hash_ranges,
    concat_ranges,
    make_struct_array,
    slice_by_bytes,
)
from hopgraph.llm.lexicon import NUMBER_WORDS, STOP_WORDS, UNITS

# The first three token kinds are anchors, which templates keep unchanged. The others become placeholders.
STOP_WORD, SIGN, WORD, NUMBER, UNIT, NAME = range(6)
# Maps each arithmetic operator to its canonical form.
ARITHMETIC_OPERATORS = {
    "+": "+",
    "-": "-",
    "−": "-",
    "*": "*",
    "×": "*",
    "/": "/",
    "÷": "/",
    "^": "^",
    "=": "=",
    "<": "<",
    ">": ">",
}
# Fixed filter size in bits (8 MB), independent of the benchmark size.
FILTER_BITS = 1 << 26
WINDOW_SCHEMA = "n_tokens long, start long, hash long, tokens array<struct<kind: tinyint, value: long>>"
CASING_SCHEMA = "word long, n_lower long, n_capitalised long, n_standing_out long"
_OTHER, _DIGIT, _SIGN, _IDEOGRAPH, _LETTER, _CAPITAL = range(6)


class BitFilter:
    """A single-hash Bloom filter of `FILTER_BITS` bits. False positives are possible; false negatives are not."""

    def __init__(self, hashes: DataFrame):
        bits = hashes.selectExpr(f"int(pmod(hash, {FILTER_BITS})) AS bit")
        words = bits.groupBy(expr("bit DIV 64 AS word")).agg(
            expr("bit_or(shiftleft(1L, bit % 64)) AS bits")
        )
        words = words.toArrow()
        self._words = np.zeros(FILTER_BITS // 64, np.uint64)
        self._words[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bits = hashes & FILTER_BITS - 1
        return (self._words[bits >> 6] >> (bits & 63) & 1).astype(bool)


@dataclass(frozen=True)
class TemplateTokenizer:
    """Tokenizer that converts texts to template windows.

    A token is a run of letters, a number, one ideograph, or an arithmetic operator between operands (numbers, units or
    single letters). Everything else is skipped. Tokens are classified twice. With *original casing*, a name is any
    capitalised word outside the lexicon. With *truecasing*, a benchmark word's most common casing determines whether it
    is a name, so a copy produces the same template regardless of case.

    A window with fewer than `min_anchors` anchors is too generic to use as a template. It is matched literally, and
    also as a template after expanding left or right to include that many anchors. An item with fewer anchors in total
    uses every window that has at least one. An item shorter than `window` is a single window, with no minimum length.
    """

    window: int = 8
    min_anchors: int = 3
    stop_words: Collection[str] = STOP_WORDS
    number_words: Collection[str] = NUMBER_WORDS
    units: Collection[str] = UNITS

    def casings(
        self, word_filter: BitFilter | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count how often each word is lower case, capitalised, and capitalised after a lower-case token.

        Only words outside the lexicon that pass `word_filter`, if given, are counted.
        """
        for _, tokens in self._tokenized(batches):
            follows_lower = np.roll(tokens.is_lower, 1)
            follows_lower[tokens.offsets[tokens.offsets < len(follows_lower)]] = False
            is_name = tokens.kind == NAME
            is_selected = (is_name | (tokens.kind == WORD)) & (
                word_filter is None or word_filter.has(tokens.value)
            )
            words = pa.array(
                tokens.value[is_selected].view(np.int64)
            ).dictionary_encode()
            word_idx, n_words = words.indices.to_numpy(), len(words.dictionary)
            casing_masks = {
                "n_lower": tokens.is_lower,
                "n_capitalised": is_name,
                "n_standing_out": is_name & follows_lower,
            }
            counts = {
                name: np.bincount(word_idx[mask[is_selected]], minlength=n_words)
                for name, mask in casing_masks.items()
            }
            yield pa.record_batch({"word": words.dictionary, **counts})

    def item_windows(
        self, casing_filter: BitFilter, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield every window of each row's `text`, along with the row's other columns. See `_TokenBatch.readings`."""
        for rows, tokens in self._tokenized(batches):
            sizes = np.clip(np.diff(tokens.offsets), 1, self.window)
            windows = []
            for kinds in tokens.readings(casing_filter):
                is_sparse = (
                    np.diff(lengths_to_offsets(kinds <= WORD)[tokens.offsets])
                    < self.min_anchors
                )
                windows.append(
                    tokens.windows(kinds, sizes, self.min_anchors, is_sparse)
                )
            yield tokens.as_rows(rows, windows)

    def screened_windows(
        self,
        casing_filter: BitFilter,
        sizes: list[int],
        window_filter: BitFilter,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the windows of the given `sizes` whose hash passes `window_filter`."""
        for rows, tokens in self._tokenized(batches):
            candidates = []
            for kinds in tokens.readings(casing_filter):
                for size in sizes:
                    window_args = (
                        np.full(rows.num_rows, size),
                        self.min_anchors,
                        np.full(rows.num_rows, True),
                    )
                    windows = tokens.windows(kinds, *window_args)
                    candidates.append(
                        windows[:, window_filter.has(windows[-1].view(np.uint64))]
                    )
            yield tokens.as_rows(rows, candidates)

    def _tokenized(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _TokenBatch]]:
        words_by_kind = {
            STOP_WORD: self.stop_words,
            NUMBER: self.number_words,
            UNIT: self.units,
        }
        lexicon = {
            value: kind
            for kind, words in words_by_kind.items()
            for value in _TokenBatch([" ".join(words)], {}).value
        }
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                yield batch[chunk].drop_columns(["text"]), _TokenBatch(
                    batch["text"][chunk].to_pylist(), lexicon
                )


class _TokenBatch:
    """The tokens of a batch of texts, stored in flat arrays and delimited per text by `offsets`.

    `kind` is a token's kind with original casing, `value` is the hash of its lower-cased text, and `is_lower` is whether
    it starts with a lower-case letter. `lexicon` maps known token hashes to their kinds.
    """

    def __init__(self, texts: list[str], lexicon: dict[int, int]):
        code_points, offsets = to_code_points(
            [unicodedata.normalize("NFKC", text) + " " for text in texts]
        )
        classes = map_characters(code_points, _character_class, np.uint8)
        between_digits = (
            np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
        )
        classes[
            between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
        ] = _DIGIT
        run_class = np.minimum(classes, _LETTER)
        bounds = np.flatnonzero(
            (run_class != np.roll(run_class, 1))
            | (run_class == _IDEOGRAPH)
            | (run_class == _SIGN)
        )
        is_token = run_class[bounds[:-1]] != _OTHER
        starts = bounds[:-1][is_token]
        ends = bounds[1:][is_token]

        first_class = classes[starts]
        value = hash_ranges(
            map_characters(code_points, _normalise_character, np.uint32), starts, ends
        )
        is_name = (first_class == _CAPITAL) & (classes[starts + 1] == _LETTER)
        kind = np.select(
            [first_class == _DIGIT, first_class == _SIGN, is_name],
            [NUMBER, SIGN, NAME],
            WORD,
        ).astype(np.uint8)
        lexicon_idx = (
            pc.index_in(value, pa.array(list(lexicon), pa.uint64()))
            .fill_null(-1)
            .to_numpy()
        )
        kind[lexicon_idx >= 0] = np.array(list(lexicon.values()), np.uint8)[
            lexicon_idx[lexicon_idx >= 0]
        ]

        is_operand = (
            (kind == NUMBER)
            | (kind == UNIT)
            | (first_class >= _LETTER) & (ends - starts == 1)
        )
        is_valid = ~_find_dangling_operators(
            kind == SIGN, is_operand, np.searchsorted(starts, offsets)
        )
        self.offsets = np.searchsorted(starts[is_valid], offsets)
        self.kind = kind[is_valid]
        self.value = value[is_valid]
        self.is_lower = first_class[is_valid] == _LETTER

    def readings(self, casing_filter: BitFilter) -> tuple[np.ndarray, np.ndarray]:
        """Return the token kinds with original casing and with truecasing.

        `casing_filter` holds each word's atypical form: its hash, XORed with 1 if that form is the capitalised one.
        """
        is_name = self.kind == NAME
        has_atypical_case = (is_name | (self.kind == WORD)) & casing_filter.has(
            self.value ^ is_name
        )
        return self.kind, np.where(
            has_atypical_case, WORD + NAME - self.kind, self.kind
        )

    def windows(
        self,
        kinds: np.ndarray,
        sizes: np.ndarray,
        min_anchors: int,
        is_sparse: np.ndarray,
    ) -> np.ndarray:
        """Return all windows as an array with rows `start`, `end` and `hash`. `sizes` and `is_sparse` are per text."""
        n_windows = np.maximum(np.diff(self.offsets) - sizes + 1, 0)
        text_idx = np.repeat(np.arange(len(sizes)), n_windows)
        starts = concat_ranges(self.offsets[:-1], n_windows)
        ends = starts + sizes[text_idx]
        is_anchor = kinds <= WORD
        cumulative_anchors = lengths_to_offsets(is_anchor)
        n_anchors = cumulative_anchors[ends] - cumulative_anchors[starts]
        generic_idx = np.flatnonzero(n_anchors < min_anchors)
        literal_bounds = starts[generic_idx], ends[generic_idx]
        expanded_bounds = self._widened(
            np.flatnonzero(is_anchor),
            min_anchors,
            text_idx[generic_idx],
            *literal_bounds,
        )
        has_enough_anchors = n_anchors >= np.where(is_sparse, 1, min_anchors)[text_idx]
        template_bounds = np.hstack(
            [[starts[has_enough_anchors], ends[has_enough_anchors]], expanded_bounds]
        )
        symbols = np.where(is_anchor, self.value, kinds)
        hash_inputs = (template_bounds, symbols), (literal_bounds, self.value)
        return np.hstack(
            [
                [*bounds, hash_ranges(values, *bounds).view(np.int64)]
                for bounds, values in hash_inputs
            ]
        )

    def _widened(
        self,
        anchors: np.ndarray,
        min_anchors: int,
        text_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return `(start, end)` of each window expanded to `min_anchors` anchors, in each direction that has enough."""
        # Pad both ends with sentinel positions that fall outside every text.
        padded_anchors = np.pad(
            anchors, min_anchors, constant_values=(-1, len(self.kind))
        )
        expanded_ends = (
            padded_anchors[np.searchsorted(anchors, starts) + 2 * min_anchors - 1] + 1
        )
        expanded_starts = padded_anchors[np.searchsorted(anchors, ends)]
        text_idx, starts, ends = expanded = np.hstack(
            [[text_idx, starts, expanded_ends], [text_idx, expanded_starts, ends]]
        )
        return expanded[
            1:,
            (starts >= self.offsets[text_idx]) & (ends <= self.offsets[text_idx + 1]),
        ]

    def as_rows(
        self, rows: pa.RecordBatch, windows: list[np.ndarray]
    ) -> pa.RecordBatch:
        """Deduplicate `windows` and return them with the columns of their source `rows`."""
        starts, ends, hashes = np.unique(
            np.hstack([np.empty((3, 0), np.int64), *windows]), axis=1
        ).copy()
        text_idx = np.searchsorted(self.offsets, starts, "right") - 1
        token_idx = concat_ranges(starts, ends - starts)
        tokens = make_struct_array(
            kind=self.kind[token_idx].view(np.int8),
            value=self.value[token_idx].view(np.int64),
        )
        columns = {name: rows[name].take(text_idx) for name in rows.schema.names}
        columns |= {
            "n_tokens": np.diff(self.offsets)[text_idx],
            "start": starts - self.offsets[text_idx],
        }
        tokens = pa.ListArray.from_arrays(lengths_to_offsets(ends - starts), tokens)
        return pa.record_batch(columns | {"hash": hashes, "tokens": tokens})


def _find_dangling_operators(
    is_operator: np.ndarray, is_operand: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Flag operators missing a left or right operand within their own text, skipping over adjacent operators."""
    operators = np.flatnonzero(is_operator)
    non_operators = np.append(np.flatnonzero(~is_operator), -1)
    text_idx = offsets_to_segment_ids(offsets)
    # Index -1 is a sentinel for positions beyond either end.
    operand_text_idx = np.append(np.where(is_operand, text_idx, -1), -1)
    next_idx = np.searchsorted(non_operators[:-1], operators)
    is_dangling = is_operator.copy()
    is_dangling[operators] = np.any(
        [
            operand_text_idx[non_operators[next_idx - shift]] != text_idx[operators]
            for shift in (0, 1)
        ],
        axis=0,
    )
    return is_dangling


def _normalise_character(character: str) -> int:
    return ord(ARITHMETIC_OPERATORS.get(character) or character.lower()[0])


def _character_class(character: str) -> int:
    if character.isdecimal():
        return _DIGIT
    if unicodedata.category(character)[0] not in "LM":
        return _SIGN if character in ARITHMETIC_OPERATORS else _OTHER
    if unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return _CAPITAL if character.isupper() else _LETTER
