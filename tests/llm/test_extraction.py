import html
import re

import numpy as np
import pytest

from hopgraph.llm import queries
from hopgraph.llm.extraction import fit_block_labeller
from hopgraph.llm.extraction.leaves import parse_leaves
from hopgraph.llm.extraction.network import BidirectionalLSTM
from hopgraph.llm.extraction.supervision import LayoutGenerator
from tests.llm.made_up import generate_text

BLOCKS = [
    generate_text(seed, count).capitalize() + "."
    for seed, count in enumerate([6, 70, 4, 45, 90])
]
ARTICLE_TEMPLATE = "<h1>{}</h1><p>{}<p>{}</p>{{advert}}<p>{}</p><p>{}</p>".format(
    *BLOCKS
)
HTML_FRAGMENTS = {
    "links": "<ul>" + "<li><a href='/'>Home page</a>" * 5 + "</ul>",
    "line": generate_text(11, 12) + ".",
    "remark": f"<div><span>kamo</span><p>{generate_text(12, 40)}.</p></div>",
    "story": ARTICLE_TEMPLATE.format(advert=""),
    "story_with_advert": ARTICLE_TEMPLATE.format(
        advert=f"<div class='inline-ad'><p>{generate_text(13, 15)}.</p></div>"
    ),
}
LAYOUTS = [
    "<header><h1>Site</h1><nav>{links}</nav></header><main><article>{story_with_advert}</article>"
    "<section id='comments'><h2>Replies</h2>{remark}{remark}</section></main><aside><p>{line}</aside>"
    "<form><label>{line}</label><input><button>Go</button></form><footer>{line}</footer>",
    "<div class='cookieNotice'>{line}</div><div id='menu'>{links}</div><div class='post-body'>{story_with_advert}</div>"
    "<div class='sidebar'><p>{line}{links}</div><div class='comment-list'>{remark}</div><div id='foot'>{line}</div>",
    "<div class='x1'>{links}</div><div class='x2'>{line}</div><div class='x3'>{story}</div><div>{line}{links}</div>",
    "<table><tr><td>{links}<td>{story}<td>{links}</table><center>{line}</center>",
    "<form id='all'><div class='page has-sidebar'>{links}<article>{story}</article><aside>{line}</aside></div></form>",
    "<body>{story}</body>",
]


@pytest.fixture(scope="module")
def labeller(spark, samples):
    return fit_block_labeller(queries.load_table(spark, samples, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c --><p> a\n b&nbsp;&lt;&#233; ",
            ["a b <é"],
        ),
        (
            "<p><b>un</b>broken<br>line<p>next</div><br> <br>last<hr>end",
            ["unbroken line", "next", "last", "end"],
        ),
        (
            "<div hidden>a<p>b</div><p style='display: none'>c<p>d<select><option>e</select>",
            ["d"],
        ),
        ("<![if x]>a < b<![endif]><![oops", ["a < b"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "unseen text",
        "loose tags",
        "hidden elements",
        "marked sections",
        "deep nesting",
    ],
)
def test_parse_leaves_returns_visible_text(page, texts):
    assert [leaf.text for leaf in parse_leaves(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalLSTM(4, 3, rng)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    inputs = rng.normal(size=(9, 4))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.random(9) < 0.5

    def compute_loss(name, delta):
        network.weights[name] += delta
        logits = network.logits(inputs, offsets)
        network.weights[name] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(inputs, offsets, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * np.sum(gradient * delta), 1e-4, 0
        )


def test_context_is_bidirectional_and_limited_to_each_sequence():
    rng = np.random.default_rng(0)
    network = BidirectionalLSTM(4, 8, rng)
    inputs = rng.normal(size=(7, 4))
    offsets = np.array([0, 2, 5, 7])
    perturbed_inputs = inputs.copy()
    perturbed_inputs[3] += 1
    is_affected = network.logits(inputs, offsets) != network.logits(
        perturbed_inputs, offsets
    )
    assert np.flatnonzero(is_affected).tolist() == [2, 3, 4]


def test_query_extracts_article_element_text(spark, samples, sample):
    results = {
        row.page_id: row for row in queries.html_extraction(spark, samples).collect()
    }
    for page in sample("pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = [
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in re.split("<p>", article)
        ]
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        assert results[page["page_id"]][:4] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_extracts_articles_from_layouts_not_in_samples(labeller, frame):
    pages_df = frame(
        [
            (page_id, layout.format(**HTML_FRAGMENTS))
            for page_id, layout in enumerate(LAYOUTS)
        ],
        "id int, html string",
    )
    actual = {
        row.id: row.text.split("\n\n") for row in labeller.extract(pages_df).collect()
    }
    assert actual == dict.fromkeys(range(len(LAYOUTS)), BLOCKS)


def make_wrapped_page(wrapper_tags, article_tag):
    """Render the first layout prefixed with `wrapper_tags`, using `article_tag` as the article's start tag."""
    return wrapper_tags + LAYOUTS[0].format(**HTML_FRAGMENTS).replace(
        "<article>", article_tag
    )


def distinct_words(count):
    return [
        "".join(chr(ord("q") + int(digit)) for digit in f"{number:06d}")
        for number in range(count)
    ]


HTML_WRAPPERS = {
    "hundreds of class words": (
        f"<div class='{' '.join(distinct_words(600))}'>",
        "<article>",
    ),
    "deep and named anew": (
        "".join(f"<div class='{word}'>" for word in distinct_words(50_000)),
        "<article>",
    ),
    "topic classes": ("", "<article class='post tag-social category-legal'>"),
    "bare topic words": ("", "<article class='post social legal'>"),
    "open for comments": ("", "<article class='entry comments-open'>"),
    "named after its sidebar": ("<div class='layout sidebar-right'>", "<article>"),
}


def test_extraction_is_unaffected_by_deep_nesting_and_misleading_classes(
    labeller, frame
):
    pages_df = frame(
        [(name, make_wrapped_page(*tags)) for name, tags in HTML_WRAPPERS.items()],
        "name string, html string",
    )
    actual = {
        row.name: row.text.split("\n\n")
        for row in labeller.extract(pages_df).drop("html").collect()
    }
    assert actual == dict.fromkeys(HTML_WRAPPERS, BLOCKS)


def test_leaf_path_includes_known_ancestor_names_at_any_depth():
    page = (
        HTML_WRAPPERS["deep and named anew"][0]
        + "<div class='ad'><h1>title</h1><aside class='ad'>text"
    )
    paths = [leaf.path for leaf in parse_leaves(page, known={"aside", ".ad", "^ad"})]
    assert paths == [{"^ad"}, {"^ad", "aside", ".ad"}]


def test_accuracy_on_held_out_generated_pages(labeller):
    generator = LayoutGenerator(
        [generate_text(seed, 5 + seed) + "." for seed in range(120)], seed=99
    )
    pages, labels = zip(*(generator.page() for _ in range(200)))
    assert (
        np.mean(np.concatenate(labeller.label(pages)) == np.concatenate(labels)) > 0.98
    )


def test_extracts_long_article_without_truncation(labeller, frame):
    blocks = [generate_text(seed, 1 + seed % 30) for seed in range(4000)]
    page = f"<nav>{HTML_FRAGMENTS['links']}</nav><article><p>{'<p>'.join(blocks)}</article><footer>{HTML_FRAGMENTS['line']}</footer>"
    assert labeller.extract(
        frame([(page,)], "html string")
    ).first().text == "\n\n".join(blocks)


def test_labeller_fit_on_empty_table_handles_null_empty_and_duplicate_pages(frame):
    schema = "html string, text int, other int"
    page = LAYOUTS[0].format(**HTML_FRAGMENTS)
    labeller = fit_block_labeller(frame([], schema))
    assert labeller.extract(frame([], schema)).count() == 0
    extracted_df = labeller.extract(
        frame(
            [(None, 0, 0), ("", 0, 1), ("<p></p>", 0, 2), (page, 0, 3), (page, 0, 3)],
            schema,
        )
    )
    article = (3, "\n\n".join(BLOCKS))
    assert sorted((row.other, row.text) for row in extracted_df.collect()) == [
        (0, ""),
        (1, ""),
        (2, ""),
        article,
        article,
    ]
