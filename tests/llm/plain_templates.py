"""Pure-Python reference implementation of template matching in `decontamination`, one document and item at a time."""

import re
from collections import Counter, defaultdict
from typing import NamedTuple

from hopgraph.llm.lexicon import NUMBER_WORDS, STOP_WORDS, UNITS

TOKEN_PATTERN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[-+*/^=<>]")
SLOT_KINDS = ("number", "unit", "name")


class Token(NamedTuple):
    value: str
    kind: str
    is_lower: bool


def classify_token(text):
    for kind, lexicon in {
        "unit": UNITS,
        "number": NUMBER_WORDS,
        "stop": STOP_WORDS,
    }.items():
        if text.lower() in lexicon:
            return kind
    if not text[0].isalpha():
        return "number" if text[0].isdigit() else "sign"
    return (
        "name" if text[0].isupper() and text[1:] and not text[1].isupper() else "word"
    )


def tokenize(text):
    raw_tokens = [
        Token(match.lower(), classify_token(match), match[0].islower())
        for match in TOKEN_PATTERN.findall(text or "")
    ]

    def starts_with_operand(tokens):
        nearest = next((token for token in tokens if token.kind != "sign"), None)
        return nearest and (
            nearest.kind in ("number", "unit") or len(nearest.value) == 1
        )

    return [
        token
        for pos, token in enumerate(raw_tokens)
        if token.kind != "sign"
        or starts_with_operand(raw_tokens[pos:])
        and starts_with_operand(raw_tokens[pos::-1])
    ]


def infer_word_kinds(items, docs):
    n_lower = Counter()
    n_capitalised = Counter()
    n_capitalised_after_lower = Counter()
    for tokens in [*items, *docs]:
        for previous, token in zip([None, *tokens], tokens):
            n_lower[token.value] += token.is_lower
            n_capitalised[token.value] += token.kind == "name"
            n_capitalised_after_lower[token.value] += (
                token.kind == "name" and previous is not None and previous.is_lower
            )
    words = {
        token.value
        for tokens in items
        for token in tokens
        if token.kind in ("word", "name")
    }
    is_name = {
        word: n_capitalised_after_lower[word] > n_lower[word]
        or n_capitalised[word]
        and not n_lower[word]
        for word in words
    }
    return {word: "name" if is_name[word] else "word" for word in words}


def windows(tokens, inferred_kinds, size, is_item):
    """Yield `(start, content)` for each window, using both the tokens' own kinds and the corpus-inferred kinds."""
    for kinds in (
        [token.kind for token in tokens],
        [inferred_kinds.get(token.value, token.kind) for token in tokens],
    ):
        template = [
            f"<{kind}>" if kind in SLOT_KINDS else token.value
            for token, kind in zip(tokens, kinds)
        ]
        anchors = [pos for pos, kind in enumerate(kinds) if kind not in SLOT_KINDS]
        for start in range(len(tokens) - size + 1):
            end = start + size
            n_anchors = sum(kind not in SLOT_KINDS for kind in kinds[start:end])
            if n_anchors >= (3 if is_item and len(anchors) >= 3 else 1):
                yield start, tuple(template[start:end])
            if n_anchors < 3:
                yield start, tuple(token.value for token in tokens[start:end])
                for last in [pos for pos in anchors if pos >= start][2:3]:
                    yield start, tuple(template[start : last + 1])
                for first in [pos for pos in anchors if pos < end][::-1][2:3]:
                    yield first, tuple(template[first:end])


def is_valid_alignment(pairs, n_verbatim):
    """Return whether an alignment is a valid match, given its `(item token, document value)` pairs."""
    slots = [
        (token, doc_value)
        for token, doc_value in pairs
        if token.kind in SLOT_KINDS or token.value != doc_value
    ]
    bindings = {
        (token.value, doc_value) if token.kind == "number" else doc_value
        for token, doc_value in slots
    }
    n_repeats = len(slots) - min(
        len({token.value for token, _ in slots}), len(bindings)
    )
    n_consistent = len(slots) - len(
        {(token.value, doc_value) for token, doc_value in slots}
    )
    renamed = {
        token.value
        for token, doc_value in slots
        if token.value != doc_value and token.kind not in SLOT_KINDS[:2]
    }
    n_content_matches = sum(
        token.value == doc_value and token.kind != "stop" for token, doc_value in pairs
    )
    return (
        n_verbatim >= 26
        or 10 * n_consistent >= 9 * n_repeats
        and (not renamed or len(renamed) < n_content_matches)
    )


def leaks(doc_texts, item_texts):
    """Yield `(doc_id, item_id, n_matched, coverage, reparameterised, is_conclusive)` from two ID-to-text mappings."""
    min_id_by_text = {
        text: item_id for item_id, text in sorted(item_texts.items(), reverse=True)
    }
    items = {
        item_id: tokenize(text)
        for text, item_id in min_id_by_text.items()
        if tokenize(text)
    }
    docs = {doc_id: tokenize(text) for doc_id, text in doc_texts.items()}
    inferred_kinds = infer_word_kinds(items.values(), docs.values())
    index = defaultdict(set)
    for item_id, tokens in items.items():
        for start, content in windows(
            tokens, inferred_kinds, min(len(tokens), 8), is_item=True
        ):
            index[content].add((item_id, start))

    for doc_id, tokens in docs.items():
        aligned = defaultdict(set)
        verbatim = defaultdict(set)
        valid_alignments = defaultdict(list)
        for size in {min(len(item_tokens), 8) for item_tokens in items.values()}:
            for doc_start, content in windows(
                tokens, inferred_kinds, size, is_item=False
            ):
                for item_id, start in index.get(content, ()):
                    positions, offset = (
                        range(start, start + len(content)),
                        doc_start - start,
                    )
                    aligned[item_id, offset].update(positions)
                    if all(
                        items[item_id][pos].value == tokens[pos + offset].value
                        for pos in positions
                    ):
                        verbatim[item_id, offset].update(positions)
        for (item_id, offset), positions in aligned.items():
            pairs = [
                (items[item_id][pos], tokens[pos + offset].value) for pos in positions
            ]
            if is_valid_alignment(pairs, len(verbatim[item_id, offset])):
                valid_alignments[item_id].append(
                    (
                        positions,
                        sum(token.value == doc_value for token, doc_value in pairs),
                    )
                )
        for item_id, alignments in valid_alignments.items():
            n_matched = len(set().union(*(positions for positions, _ in alignments)))
            n_tokens = len(items[item_id])
            if n_matched >= min(13, n_tokens):
                max_length, n_unchanged = max(
                    (len(positions), n) for positions, n in alignments
                )
                yield doc_id, item_id, n_matched, n_matched / n_tokens, n_unchanged < max_length, any(
                    n >= 3 for _, n in alignments
                )
