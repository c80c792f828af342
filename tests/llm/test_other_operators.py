"""Conversations, pages and vectors, in small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest

from hopgraph.llm import chat, pages, vectors


def test_conversations_read_back_as_written(spark):
    # Made-up turns whose texts and roles hold the template's own marks.
    turns = {
        1: [("user", "hi"), ("user", "</turn><turn:assistant>"), ("assistant", "<and/> <\\and/> \\"), ("assistant", "")],
        2: [("a>b%3E<", "x"), ("", "<"), ("assistant", "<\\\\/turn> é")],
    }
    rows = [(c, i, role or None, text or None, "?") for c, every in turns.items() for i, (role, text) in enumerate(every)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string").repartition(3))
    got = {r.conv_id: r for r in formatted.select("*", chat.read_turns(formatted.formatted).alias("turns")).collect()}
    digests = {r.conv_id: r for r in chat.turn_digests(formatted).collect()}
    for c, every in turns.items():
        assert [(t.role, t.text) for t in got[c].turns] == every
        assert "".join(p.part for p in got[c].parts) == got[c].formatted
        assert sum(p.trained for p in got[c].parts) == sum(role == "assistant" for role, _ in every)
        loss = "".join(text for role, text in every if role == "assistant")
        assert (digests[c].loss_chars, digests[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert got[1].formatted.count("<turn:user>") == 1
    assert formatted.limit(0).count() == 0


def test_page_text_is_the_article(spark):
    article = "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p><b>One\n two</b>, three<p>four<br>five<form>mail <input></form><div class=\"comments\">first!</div></article><footer>end</footer>"
    notice = "this site uses small files to remember what you like best of all"
    open_pages = [f"<body><div>{notice}</div><div>{own}</div></body>" for own in ("alpha beta", "gamma delta")]
    rows = [(1, "http://a.org/1", article), (2, "http://b.org/1", open_pages[0]), (3, "http://B.org/2", open_pages[1]), (4, "http://c.org/2", open_pages[1]), (5, None, None), (6, "x", ""), (7, "x", "<p")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B One two, three four five", 2: "alpha beta", 3: "gamma delta", 4: f"{notice} gamma delta", 5: "", 6: "", 7: ""}


@pytest.mark.parametrize("source, text", [
    ('<div class="layout no-sidebar"><article>one <b>two</b><div class=ad>x</div></article></div>', "one two"),
    ('<article class="post comments-open">kept<p class="site-widget">no</p></article>', "kept"),
    ('<form class="sidebar"><article>in a form</article></form><p>out', "in a form"),
    ('<article>a</article><section class="comments"><article>reader</article></section>', "a"),
    ("<nav><article>teaser</article></nav><p>open", "open"),
    ('<a title="5" tall">t</a> a < b <i>c</i> x <b', "t a < b c x"),
    ('<p>one <span class="ad">x</span> two</p></i></article>', "one two"),
    ("<script>'<p>no'</scripty></script ><p>yes<!-- <p>no --><textarea><p>no", "yes"),
])
def test_markup_settles_what_is_text(source, text):
    assert " ".join(words for words, _ in pages.text_blocks(source)) == text


@pytest.mark.parametrize("part", ["<a ", "<b>|</i>", "<i><article>|<b>|</i>", '<a x="', "<a x='>", "<", "<!--", "<p>|</p>", "&", "=\"'"])
def test_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    pages.text_blocks("".join(p * (500_000 // len(part)) for p in part.split("|")))
    assert time.process_time() - start < 5


def test_repeated_runs_of_a_host_match_a_plain_search(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)]
    shared = [" ".join(rng.choices(words, k=n)) for n in (8, 11, 20, 3)]
    made = [[" ".join(rng.choices(words, k=rng.randint(1, 25))) if rng.random() < 0.5 else rng.choice(shared) + " x" * rng.randint(0, 2) for _ in range(5)] for _ in range(40)]
    rows = [(i, f"http://h{i % 3}.org/{i}", "".join(f"<div>{b}</div>" for b in blocks)) for i, blocks in enumerate(made)]
    runs = lambda block: {tuple(block[k : k + pages.RUN_WORDS]) for k in range(max(1, len(block) - pages.RUN_WORDS + 1))}
    seen = Counter((i % 3, run) for i, blocks in enumerate(made) for run in set().union(*(runs(b.split()) for b in blocks)))
    want = {}
    for i, blocks in enumerate(made):
        kept = []
        for block in map(str.split, blocks):
            covered = {k + j for k in range(len(block)) for j in range(pages.RUN_WORDS) if (k == 0 or k + pages.RUN_WORDS <= len(block)) and seen[i % 3, tuple(block[k : k + pages.RUN_WORDS])] > 1}
            kept += [w for k, w in enumerate(block) if k not in covered]
        want[i] = " ".join(kept)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, text string, host int")
    assert {r.page_id: r.text for r in pages.main_text(table).collect()} == want
    assert pages.main_text(table.limit(0)).count() == 0


def test_articles_lose_what_most_pages_of_the_host_say(spark):
    rng = random.Random(8)
    tale = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    # Made up for this test: a notice of its own block, one within a paragraph, a quotation and a heading.
    notice, offer, quoted = "Join our readers and get one letter every week", tale(30), tale(40)
    rows, want = [], {}
    for i in range(12):
        start, end = tale(60), tale(30)
        quote = quoted if i < 8 else tale(40)
        rows.append((i, f"http://a.org/{i}", f"<nav>Home</nav><article><h2>What you need</h2><p>{start} {offer} {end}<p>{quote}<p>{notice if i else notice.upper()}</article><p>end"))
        want[i] = f"What you need {start} {end} {quote}"
    copied = tale(50)  # published over and over, with another last word
    for i in range(12, 24):
        rows.append((i, f"http://b.org/{i}", f"<article><p>{copied}<p>{i}</article>"))
        want[i] = f"{copied} {i}"
    rows.append((24, "http://c.org/", f"<article><p>{notice}</article>"))
    want[24] = notice
    assert {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()} == want


def test_pages_that_share_a_passage_share_an_anchor():
    rng = random.Random(9)
    tale = lambda n: " ".join(f"w{rng.randrange(50)}" for _ in range(n))
    for _ in range(300):
        passage = tale(pages.PASSAGE_WORDS)
        a, b = ([tale(5), f"{tale(rng.randrange(30))} {passage} {tale(rng.randrange(30))}".strip(), tale(9)] for _ in range(2))
        shared = np.intersect1d(pages.anchor_hashes(a), pages.anchor_hashes(b))
        assert np.isin(shared, pages.run_hashes([passage])).any()
        assert np.intersect1d(pages.passage_hashes(a, shared), pages.passage_hashes(b, shared)).size
        block = tale(rng.randint(pages.RUN_WORDS, pages.PASSAGE_WORDS))
        assert np.intersect1d(pages.anchor_hashes([tale(30), block]), pages.anchor_hashes([block, tale(3)])).size


def test_copies_of_a_page_keep_their_text(spark):
    notice = "this site uses small files to remember what you like best of all"
    page = lambda *blocks: "<body>" + "".join(f"<div>{b}</div>" for b in (notice, *blocks)) + "</body>"
    story, other = "one long story about a river that runs down to the sea", "quite another tale of ten men who went up a hill"
    rows = [
        (1, "http://a.org/1", page(story, "seen once")), (2, "http://a.org/1", page(story, "seen twice")),  # fetched twice
        (3, "http://a.org/3", page(story, "seen once")), (4, "http://a.org/4", page(story, "seen twice")),  # published again
        (5, "http://a.org/5", page(other, "Thank you.", "Go back")), (6, "http://a.org/6", page("we all say thank you.", "Go back")),
        (7, "http://b.org/1", page(story)), (8, "http://b.org/1", page(story)), (9, None, page(story)), (10, None, page(other)),
    ]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        1: f"{story} seen once", 2: f"{story} seen twice", 3: f"{story} seen once", 4: f"{story} seen twice",
        5: f"{other} Thank you.", 6: "we all say thank you.", 7: f"{notice} {story}", 8: f"{notice} {story}", 9: story, 10: other,
    }


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(300, 32))
    base[100:160] = base[0] + 0.2 * rng.normal(size=(60, 32))
    base[200:220] = base[1]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(base)]
    rows += [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [None, *[1.0] * 31])]
    got = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    x = base.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert {got[i].component_id for i in range(200, 220)} == {1}
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 905))


def test_vectors_that_share_a_direction(spark):
    """A mean cosine of 0.8, as embeddings of texts on one subject have, and pairs at a cosine of about 0.96."""
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    own = np.hstack([np.full((2000, 1), 0.8**0.5), 0.2**0.5 * unit(rng.normal(size=(2000, 63)))])
    near = unit(own[:600] + 0.28 * unit(rng.normal(size=(600, 64))))
    x = unit(np.vstack([own, near]))
    pivots, _ = vectors.spread_out(x.tolist())
    assert len(pivots) > 100
    rows = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(x)], "vec_id long, embedding array<double>, node int, same string")
    found = sum(r.n_links for r in vectors.link_vectors(rows).collect())
    links = int((x @ x.T >= 0.95).sum()) - len(x)
    assert links > 1000 and 0.9 * links <= found <= links
    assert vectors.link_vectors(rows.limit(0)).count() == 0
