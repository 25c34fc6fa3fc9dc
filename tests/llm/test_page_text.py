"""Main text of pages made up for the test, and message passing against a sum over all states."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from fundspark.llm.page_text import Forest, PageModel, extract_main_text, fit_page_model, main_texts, pass_messages, read_page


def test_messages_give_the_sum_over_all_states():
    rng = np.random.default_rng(2)
    parent = np.array([-1, 0, 0, 1, 1, 2, 5, -1, 7])
    depth = np.array([0, 1, 1, 2, 2, 2, 3, 0, 1])
    looks, ties = rng.normal(size=9), rng.normal(size=(9, 2, 2))
    content, pairs = pass_messages(looks, ties, parent, depth)
    total, expected, expected_pairs = 0.0, np.zeros(9), np.zeros((9, 2, 2))
    for states in product((0, 1), repeat=9):
        tied = [(node, states[parent[node]], states[node]) for node in range(9) if parent[node] >= 0]
        weight = np.exp(np.dot(looks, states) + sum(ties[tie] for tie in tied))
        total += weight
        expected += weight * np.array(states)
        for tie in tied:
            expected_pairs[tie] += weight
    assert np.allclose(content, expected / total)
    assert np.allclose(pairs, expected_pairs / total)


@pytest.mark.parametrize("page, runs", [
    ("<p>One &amp; two&nbsp;\n three<p>Four<br>five", ["One & two three", "Four five"]),
    ("<ul><li>a<li>b <b>c</b></ul>d", ["a", "b c", "d"]),
    ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
    ("x<script>var t='</p><p>no';</script>y<style>p{}</style><!-- no --><title>no</title>", ["xy"]),
    ('<div title="a > b">In</div></section></div> out <!-- open', ["In", "out"]),
    ("&am &copy &#233; < 3", ["&am © é < 3"]),
    ("<script>never closed", []),
    ("", []),
])
def test_runs_of_text(page, runs):
    forest = Forest()
    read_page(page, forest)
    assert [text for text in forest.text if text] == runs
    assert all(parent < node for node, parent in enumerate(forest.parent))


def made_up_page(number: int) -> tuple[str, str]:
    blocks = [f"Heading {number}", f"First words of text {number}.", f"More of it, number {number}."][: 2 + number % 2]
    main = ["article", 'div class="content"', "main"][number % 3]
    body = "".join(f"<p>{block}" for block in blocks)
    comments = f'<div class="comments"><p>I liked text {number}.</p></div>' if number % 2 else ""
    page = f"<nav><a href=/>Home {number}</a></nav><{main}>{body}</{main.split()[0]}>{comments}<footer>Rights {number}</footer>"
    return page, "\n\n".join(blocks)


def test_learns_to_find_main_texts(spark):
    model = fit_page_model(spark.createDataFrame([*map(made_up_page, range(40)), (None, "x")], "html string, text string"))
    rows = [(i, *made_up_page(i)) for i in range(100, 130)]
    rows += [rows[0], (1, None, ""), (2, "", ""), (None, "<footer>Rights</footer>", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    found = extract_main_text(pages.withColumnRenamed("main_text", "known"), model).collect()
    assert len(found) == len(rows) and all(row["main_text"] == row["known"] for row in found)
    assert extract_main_text(pages, model).columns == ["page_id", "html", "main_text"]
    assert extract_main_text(pages.limit(0), model).count() == 0


def test_very_deep_and_very_long_pages():
    model = PageModel()
    assert main_texts(["<div>" * 5000 + "deep"], model) == ["deep"]
    assert main_texts(["<p>word</p>" * 50000], model)[0].count("word") == 50000


def test_without_known_pages_all_text_counts(spark):
    model = fit_page_model(spark.createDataFrame([], "html string, text string"))
    assert main_texts(["<nav>a</nav><p>b"], model) == ["a\n\nb"]
