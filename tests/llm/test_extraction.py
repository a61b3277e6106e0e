"""Reading blocks, the network's arithmetic, and extraction from layouts that it never saw."""

import html
import random
import re

import numpy as np
import pytest

from bounceback.llm import queries
from bounceback.llm.extraction import BlockLabeller
from bounceback.llm.html_blocks import read_blocks
from bounceback.llm.recurrent import BiLstm
from bounceback.sources.tables import read_all_columns
from tests.llm.samples import evaluate_column, table
from tests.llm.sites import SITES
from tests.support import index_by_key, read_pandas_table


@pytest.fixture(scope="module")
def labeller(spark, corpus_dir):
    return BlockLabeller.fit(read_all_columns(spark, corpus_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c<p>d<div>e</div>f", ["a bc", "d", "e", "f"]),
        (
            "x &amp;lt; &#65;&#x42; &eacute;\n\t&nbsp;y &nothing;",
            ["x &lt; AB é y ¬hing;"],
        ),
        (
            '<script>"</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no -->yes<title>no',
            ["yes"],
        ),
        ("<a title='a > b' href=x>link</a> 1 < 2 <3", ["link 1 < 2 <3"]),
        ("a<br>b<br> <br/>c", ["a b", "c"]),
        ("<ul><li>a<ul><li>b</ul><li>c</ul></li></span>d", ["a", "b", "c", "d"]),
        (
            '<p hidden>no<p style="display: none">no<p>yes<svg/>!<select><option>no',
            ["yes!"],
        ),
        ('text<div class="never closed', ["text"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
        ("a&#" + "9" * 5000 + ";b&#xD800;", ["a\ufffdb\ufffd"]),
        ("<a name=top><b><div>one</b> <a href=x>block</a></div>", ["one block"]),
    ],
    ids=range(11),
)
def test_blocks_are_read_as_a_browser_shows_them(page, blocks):
    assert [block.text for block in read_blocks(page)] == blocks


def make_tiny_network():
    dice = np.random.default_rng(1)
    shapes = [weights.shape for weights in BiLstm.untrained(4, 3, dice)]
    return BiLstm(*[dice.normal(0, 0.7, shape) for shape in shapes]), dice.normal(
        size=(9, 4)
    )


def test_back_propagation_equals_finite_differences():
    (network, vectors), lengths = make_tiny_network(), np.array([3, 0, 5, 1])
    labels = np.array([1, 0, 1, np.nan, 0, 0, 1, 1, 0])

    def loss():
        chances = network.predict(vectors, lengths)
        return (
            -np.nansum(labels * np.log(chances) + (1 - labels) * np.log(1 - chances))
            / 9
        )

    for weights, gradient in zip(
        network, network.gradient(vectors, lengths, labels), strict=True
    ):
        for place in np.ndindex(weights.shape):
            before = loss()
            weights[place] += 1e-7
            assert (loss() - before) / 1e-7 == pytest.approx(gradient[place], abs=1e-5)
            weights[place] -= 1e-7


def test_an_item_is_judged_by_both_ends_of_its_own_sequence_alone():
    (network, vectors), lengths = make_tiny_network(), np.array([4, 5])
    before = network.predict(vectors, lengths)
    assert before[4:] == pytest.approx(network.predict(vectors[4:], lengths[1:]))
    for changed, other_end in ((4, 8), (8, 4)):
        after = network.predict(
            vectors + 3 * (np.arange(9) == changed)[:, None], lengths
        )
        assert after[other_end] != before[other_end] and (after[:4] == before[:4]).all()


def test_every_sample_page_gives_its_article(spark, data_dirs):
    def article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_pandas_table(data_dirs["sf0.1"], "pages")
    found = index_by_key(
        queries.page_texts(spark, data_dirs["sf0.1"]),
        "page_id",
        "url",
        "text",
        "n_chars",
    )
    assert found == {
        page_id: (url, article(page), len(article(page)))
        for page_id, url, page in pages.to_numpy()
    }


@pytest.mark.parametrize("site", SITES, ids=lambda site: site.__name__)
def test_articles_are_found_in_unfamiliar_layouts(spark, corpus_dir, labeller, site):
    dice = random.Random(2)
    words = re.findall(
        r"\w+", " ".join(read_pandas_table(corpus_dir, "documents")["text"][:100])
    )

    def prose(length):
        start = dice.randrange(len(words) - length)
        return " ".join(words[start : start + length])

    lengths = [dice.choices([5, 20, 60, 120], k=dice.randint(1, 12)) for _ in range(40)]
    articles = [[prose(6), *[prose(length) + "." for length in own]] for own in lengths]
    pages = [
        site(title, "".join(f"<p>{p}</p>" for p in body), prose)
        for title, *body in articles
    ]
    found = evaluate_column(spark, labeller.main_text("text"), pages)
    assert (
        np.mean([text.split("\n") == own for text, own in zip(found, articles)]) >= 0.9
    )


def test_null_empty_repeated_and_very_long_pages(spark, labeller):
    paragraphs = [
        f"Paragraph {number} of a very long article goes on."
        for number in range(20_000)
    ]
    long = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>© us"
    pages = [None, "", "<script>x", "<nav><a>Home</a></nav>", long, long]
    found = evaluate_column(spark, labeller.main_text("text"), pages)
    assert found == [""] * 4 + ["\n".join(paragraphs)] * 2


@pytest.mark.parametrize("rows", [[], [(None, None)] * 2], ids=["empty", "nulls"])
def test_nothing_to_learn_from(spark, rows):
    pages = table(spark, rows, page_id="bigint", html="string")
    text = BlockLabeller.fit(pages, layouts=20, steps=2).main_text()
    assert pages.select(text).collect() == [("",)] * len(rows)
