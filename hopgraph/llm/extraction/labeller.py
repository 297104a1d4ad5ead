"""Label each block of a page as article or boilerplate, using the whole page as context.

Based on Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model", 2020.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise
from math import log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, xxhash64

from hopgraph.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    hash_ranges,
    concat_ranges,
    make_struct_array,
    split_words,
    text_udf,
)
from hopgraph.llm.documents import clean_utf8, with_struct_fields
from hopgraph.llm.extraction.leaves import Leaf, names_in, parse_leaves
from hopgraph.llm.extraction.network import BidirectionalLSTM
from hopgraph.llm.extraction.supervision import (
    LABEL_MARKERS,
    LabelledPage,
    LayoutGenerator,
    labels_from_markup,
)

MAX_PATH_VOCABULARY = 256
WORD_BUCKETS = 64
N_NUMERIC_FEATURES = 9
HIDDEN_SIZE = 24
PAGES_PER_STEP = 32
# Training splits long pages into sequences of this many leaves. Inference always uses the whole page.
TRAINING_SEQUENCE_LENGTH = 80


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network and the vocabulary mapping each tag and name to its index in the tag-path vectors."""

    vocabulary: dict[str, int]
    network: BidirectionalLSTM

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main `text` extracted from each row's full-page `html`, along with `n_blocks` and `n_main_blocks`.

        Article blocks, including the title, are joined with blank lines in page order. Whitespace and single line
        breaks within a block collapse to one space. Null html and pages without an article produce "".
        """
        extract_udf = text_udf(
            self._main_texts, "text string, n_blocks long, n_main_blocks long"
        )
        return with_struct_fields(pages, extract_udf(clean_utf8("html")))

    def label(self, pages: Sequence[list[Leaf]]) -> list[np.ndarray]:
        """Return a boolean mask per page marking the leaves that belong to the article."""
        offsets = lengths_to_offsets([len(leaves) for leaves in pages])
        return np.split(
            self.network.logits(_build_feature_matrix(pages, self.vocabulary), offsets)
            > 0,
            offsets[1:-1],
        )

    def _main_texts(self, htmls: pa.Array) -> pa.Array:
        pages = [parse_leaves(html, self.vocabulary) for html in htmls.to_pylist()]
        articles = [
            [leaf.text for leaf in main_leaves]
            for main_leaves in map(compress, pages, self.label(pages))
        ]
        return make_struct_array(
            text=pa.array(map("\n\n".join, articles), pa.string()),
            n_blocks=pa.array(map(len, pages), pa.int64()),
            n_main_blocks=pa.array(map(len, articles), pa.int64()),
        )


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 256,
    max_page_bytes: int = 200_000,
    n_layouts: int = 2000,
    n_steps: int = 500,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on a sample of the `html` in `pages` plus `n_layouts` synthetic pages generated from its text.

    Sampling is hash-based, so it does not depend on partitioning. The sample has up to `max_pages` pages of up to
    `max_page_bytes` each. If no pages qualify, the labeller is trained on synthetic pages only.
    """
    htmls = pages.select(clean_utf8("html").alias("html")).filter(
        octet_length("html").between(1, max_page_bytes)
    )
    sample = (
        htmls.withColumn("lot", xxhash64(lit(seed), "html"))
        .orderBy("lot")
        .limit(max_pages)
    )
    return train_block_labeller(
        sorted(set(sample.toArrow()["html"].to_pylist())), n_layouts, n_steps, seed
    )


def train_block_labeller(
    htmls: Sequence[str], n_layouts: int, n_steps: int, seed: int
) -> BlockLabeller:
    """Train a labeller on pages that have already been sampled. See `fit_block_labeller`."""
    known_names = LABEL_MARKERS.union(_build_path_vocabulary(map(names_in, htmls)))
    sample = [parse_leaves(html, known_names) for html in htmls]
    examples = [
        (leaves, labels)
        for leaves in sample
        if any(labels := labels_from_markup(leaves))
    ]
    layout_generator = LayoutGenerator(
        [leaf.text for leaves in sample for leaf in leaves if leaf.link_share < 0.5],
        seed,
    )
    examples += [layout_generator.page() for _ in range(n_layouts)]
    common_names = _build_path_vocabulary(
        set().union(*(leaf.path for leaf in leaves)) for leaves, _ in examples
    )
    vocabulary = {name: index for index, name in enumerate(common_names)}

    rng = np.random.default_rng(seed)
    network = BidirectionalLSTM(
        len(vocabulary) + WORD_BUCKETS + N_NUMERIC_FEATURES, HIDDEN_SIZE, rng
    )
    network.train(
        _sample_batches(examples, vocabulary, rng),
        np.linspace(0.02, 0.001, n_steps).tolist(),
    )
    return BlockLabeller(vocabulary, network)


def _build_path_vocabulary(pages: Iterable[set[str]]) -> list[str]:
    counts = Counter(name for names in pages for name in names)
    return sorted(counts, key=lambda name: (-counts[name], name))[:MAX_PATH_VOCABULARY]


def _sample_batches(
    examples: Sequence[LabelledPage],
    vocabulary: dict[str, int],
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    features = np.vstack(
        [_build_feature_matrix([leaves], vocabulary) for leaves, _ in examples]
    )
    labels = np.concatenate([labels for _, labels in examples])
    page_ranges = pairwise(lengths_to_offsets([len(leaves) for leaves, _ in examples]))
    bounds = np.array(
        [
            *(
                offset
                for start, end in page_ranges
                for offset in range(start, end, TRAINING_SEQUENCE_LENGTH)
            ),
            len(labels),
        ]
    )
    while True:
        sequence_ids = rng.integers(len(bounds) - 1, size=PAGES_PER_STEP)
        lengths = bounds[sequence_ids + 1] - bounds[sequence_ids]
        rows = concat_ranges(bounds[sequence_ids], lengths)
        batch = features[rows]
        # Drop out the word features of half the leaves to prevent the network from memorising pages.
        batch[
            rng.random(len(rows)) < 0.5,
            len(vocabulary) : len(vocabulary) + WORD_BUCKETS,
        ] = 0
        yield batch, lengths_to_offsets(lengths), labels[rows]


def _build_feature_matrix(
    pages: Sequence[list[Leaf]], vocabulary: dict[str, int]
) -> np.ndarray:
    """Build one row per leaf: multi-hot tag path, normalised hashed bag of words, and size and position features."""
    leaves = [leaf for page in pages for leaf in page]
    path_to_id: dict[frozenset[str], int] = {}
    path_ids = [path_to_id.setdefault(leaf.path, len(path_to_id)) for leaf in leaves]
    path_features = np.zeros((len(path_to_id), len(vocabulary)), np.float32)
    for path, row in path_to_id.items():
        path_features[
            row, [vocabulary[name] for name in path if name in vocabulary]
        ] = 1

    words, offsets = split_words(
        pc.utf8_lower(pa.array([leaf.text for leaf in leaves], pa.string()))
    )
    data, byte_offsets = get_bytes_and_offsets(words)
    buckets = (
        hash_ranges(data, byte_offsets[:-1], byte_offsets[1:]) % WORD_BUCKETS
    ).astype(np.int64)
    word_features = np.bincount(
        offsets_to_segment_ids(offsets) * WORD_BUCKETS + buckets,
        minlength=len(leaves) * WORD_BUCKETS,
    )
    word_features = word_features.reshape(-1, WORD_BUCKETS) / (
        np.diff(offsets)[:, None] + 4
    )

    numeric_features = np.reshape(
        [row for page in pages for row in _compute_numeric_features(page)],
        (-1, N_NUMERIC_FEATURES),
    )
    return np.hstack(
        [path_features[path_ids], word_features, numeric_features], dtype=np.float32
    )


def _compute_numeric_features(leaves: list[Leaf]) -> Iterator[tuple[float, ...]]:
    """Yield the numeric features of each leaf.

    These are text length, link density, terminal punctuation, the fraction of the page's non-link text in related
    elements, and the change in container and depth from the previous leaf.
    """

    def get_group_keys(leaf: Leaf) -> tuple:
        # Out-of-vocabulary names still distinguish one part of a page from another.
        block = leaf.element
        container = leaf.element.container
        return (
            block,
            container,
            (leaf.path, block.words, container and container.words),
            "article" in leaf.path,
        )

    non_link_chars: Counter = Counter()
    for leaf in leaves:
        n_chars = len(leaf.text) * (1 - leaf.link_share)
        for key in get_group_keys(leaf):
            non_link_chars[key] += n_chars
    article_chars = non_link_chars[True]
    total_chars = non_link_chars[True] + non_link_chars[False] + 1
    for previous, leaf in zip([*leaves[:1], *leaves], leaves):
        element = leaf.element
        yield (
            log1p(len(leaf.text)) / 2 - 2,
            3 * leaf.link_share,
            leaf.text.endswith((".", "!", "?")),
            *(non_link_chars[key] / total_chars for key in get_group_keys(leaf)[:3]),
            article_chars / total_chars,
            element.container is previous.element.container,
            max(-3, min(element.depth - previous.element.depth, 3)) / 2,
        )
