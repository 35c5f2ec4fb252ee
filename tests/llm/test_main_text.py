from itertools import product
from random import Random

import numpy as np
import pytest

from chatwarden.llm.main_text import extract_main_text, train_extractor
from chatwarden.llm.page_nodes import parse_page
from chatwarden.llm.tree_model import Forest, TreeModel
from tests.llm import corpora

LABELLED_SCHEMA = "page_id bigint, html string, main_text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def generate_page(seed):
    """Return a synthetic HTML page and its expected main text."""
    rng = Random(seed)

    def random_text(max_words):
        return corpora.generate_text(rng.random(), rng.randint(1, max_words))

    title, *paragraphs = [
        random_text(6),
        *(random_text(rng.choice([3, 80])) for _ in range(1 + seed % 5)),
    ]
    body_parts = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    body_parts.insert(
        rng.randint(0, len(body_parts)), f'<div class="ad">{random_text(30)}</div>'
    )
    open_tag, close_tag = rng.choice(
        [("<article>", "</article>"), ('<div id="post">', "</div>")]
    )
    sections = [
        f'<nav><a href="/">{random_text(2)}</a></nav>',
        f"<aside><p>{random_text(90)}</p></aside>",
        f'<div class="userComments"><div><p>{random_text(200)}</p></div></div>',
        f"<footer>{random_text(9)}</footer>",
        f"{open_tag}<h1>{title}</h1>{''.join(body_parts)}{close_tag}",
    ]
    return "".join(rng.sample(sections, len(sections))), "\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, *generate_page(n)) for n in range(60)] + [
        (60, None, ""),
        (61, "<p>x", None),
    ]
    return train_extractor(corpora.make_df(spark, rows, LABELLED_SCHEMA))


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    forest = Forest(np.array([-1, 0, 1, 1, 0, -1, 5]), np.array([0, 1, 2, 2, 1, 0, 1]))
    tree_model = TreeModel(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    children = np.flatnonzero(forest.parents >= 0)
    marginals = np.zeros((7, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_scores = tree_model.edge_weights[
            states[forest.parents[children]], states[children]
        ]
        node_scores = tree_model.node_weights[range(7), states]
        marginals[range(7), states] += np.exp(node_scores.sum() + edge_scores.sum())
    beliefs = tree_model.infer(forest, np.arange(7)[:, None])
    assert beliefs.marginals == pytest.approx(marginals / marginals[0].sum())
    assert beliefs.log_partition == pytest.approx(np.log(marginals[0].sum()))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f", ["a bc d", "e", "f"]),
        ("<p>&lt;&amp;amp;&#x41;&nbsp;&copy;", ["<&amp;A ©"]),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- c -->x',
            ["x"],
        ),
        (
            '<p hidden>a</p><p>b<span style="display: none">c</span><button>d</button>',
            ["b"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            list("abcde"),
        ),
        ("</div>a < b<![if x]></p>c", ["a < b", "c"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark, model):
    cases = [(n, *generate_page(n)) for n in range(100, 160)]
    lines = [corpora.generate_text(n, 20) for n in range(5000)]
    cases += [(200, None, ""), (201, "", ""), cases[0], (None, *generate_page(0))]
    cases += [(202, f"<article><p>{'<p>'.join(lines)}", "\n".join(lines))]
    cases += [
        (203, f"<article><h1>a</h1><p>{'<b>' * 20_000}{lines[0]}", f"a\n{lines[0]}")
    ]
    pages = corpora.make_df(
        spark, [(n, None, html) for n, html, _ in cases], PAGES_SCHEMA
    )
    actual = extract_main_text(pages, model).select("page_id", "text")
    assert corpora.sorted_rows(actual) == sorted(
        ((n, text) for n, _, text in cases), key=repr
    )


def test_deeply_nested_pages_preserve_text():
    nodes = parse_page("<div>x" * 5000)
    assert sum(node.text == "x" for node in nodes) == 5000
    assert max(node.depth for node in nodes) < 300


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = train_extractor(corpora.make_df(spark, [], LABELLED_SCHEMA))
    pages = corpora.make_df(spark, [(1, "u", "<p>text")], PAGES_SCHEMA)
    assert extract_main_text(pages, empty_model).collect() == [(1, "u", "", None)]
    assert extract_main_text(
        corpora.make_df(spark, [], PAGES_SCHEMA), empty_model
    ).isEmpty()
