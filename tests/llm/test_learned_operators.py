"""Near copies, page texts, toxicity, licences and components on small made-up rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lendwise.llm import main_text, near_dedup, toxicity
from lendwise.llm.components import connected_components
from tests.llm.conftest import prose


def brute_classes(texts):
    """Classes by comparing all pairs."""
    part = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        s, t = (re.sub(r"\s+", " ", texts[i] or "") for i in (a, b))
        if part[a] != part[b] and (s == t or near_dedup.similarity(s, t) >= 0.8):
            low, high = sorted((part[a], part[b]))
            part = {i: low if p == high else p for i, p in part.items()}
    return part


def test_near_duplicate_classes(spark, docs, texts, no_docs):
    """Also a group around one text whose members are mostly under the threshold among each other."""
    rng, base = random.Random(5), prose(50, 150).split()
    group = {}
    for i in range(100, 160):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = prose(rng.random(), 1)
        group[i] = " ".join(words)
    more = spark.createDataFrame([(i, t, "en", "", 0, 0, "") for i, t in group.items()], docs.schema)
    want = brute_classes({i: t for i, t in texts.items() if i != 7} | group) | {7: 7}
    both = docs.unionByName(more)
    got = {r.doc_id: r for r in near_dedup.near_duplicate_classes(both).collect()}
    assert {i: r.class_id for i, r in got.items()} == want
    assert all(r.class_size == list(want.values()).count(r.class_id) for r in got.values())
    kept = near_dedup.drop_near_copies(both)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_dedup.near_duplicate_classes(no_docs).count() == 0


def test_outlying_near_copies_meet(spark, monkeypatch):
    """Pairs that are alike, but not like any other member of their one large bucket."""
    signatures = near_dedup.signatures
    monkeypatch.setattr(near_dedup, "signatures", lambda docs: signatures(docs).withColumn("bands", F.expr("array(1L)")))
    base = prose(70, 100)
    rows = [(i, f"{base} {prose(i, 2)}") for i in range(100, 150)]
    rows += [(i + k, f"{prose(i, 100)} {prose(i + k, 2)}") for i in range(0, 20, 2) for k in (0, 1)]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {i: 100 if i >= 100 else i - i % 2 for i, _ in rows}


def test_sketches_never_rule_out_a_similar_pair():
    rng = random.Random(8)
    for n in range(200):
        words = prose(n, rng.randint(1, 300)).split() * rng.randint(1, 2)
        other = [w if rng.random() > 0.03 else "new" for w in words]
        (s, *x), (t, *y) = (near_dedup.sketch(*near_dedup.shingles(" ".join(w))).tolist() for w in (words, other))
        differing = sum(((a ^ b) & (1 << 64) - 1).bit_count() for a, b in zip(x, y))
        assert (s + t - differing) / (s + t + differing) >= near_dedup.similarity(" ".join(words), " ".join(other)) - 1e-12


def test_signature_agreement_estimates_similarity():
    rng, gaps = random.Random(3), []
    for n in range(60):
        words = prose(n, 150).split()
        other = list(words) + words[: rng.randrange(60)]
        for _ in range(rng.randrange(12)):
            other[rng.randrange(150)] = "new"
        a, b = " ".join(words), " ".join(other)
        s, t = (near_dedup.dart_signature(*near_dedup.shingles(x)) for x in (a, b))
        gaps.append((s == t).mean() - near_dedup.similarity(a, b))
    assert abs(np.mean(gaps)) < 0.03 and np.std(gaps) < 0.08


def test_connected_components(spark):
    links = [(1, 2), (3, 2), (3, 4), (9, 8), (8, 7), (5, 5)] + [(20, i) for i in range(21, 60)] + [(i, i + 1) for i in range(100, 130)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 7, 9: 7} | {i: 20 for i in range(20, 60)} | {i: 100 for i in range(100, 131)}


PAGE = """<html><head><title>T</title></head><body class="no-sidebar"><header><a href=/>Home</a></header>
<div id="cookie-notice">We use cookies, fine?</div><nav><ul><li><a href=/a>A</a></ul></nav>
<div class="content"><h1>Title &amp; more</h1><p>First  paragraph, with <b>bold</b> text,<br>and commas, long enough to be scored well.
<p>Short.<ul><li>one<li>two</ul><div class="ad-slot">Buy, now, cheap</div><form><p>Your name, please</p></form>
<blockquote>A quotation, at the end.</blockquote><section id=comments><p>Great article, thanks, really, a lot, indeed, truly.</p></section></div>
<aside><p>Elsewhere, other, things</p></aside><footer>&copy; me</footer><script>var a = "<p>no, no, no</p>";</script></body></html>"""


def test_main_text(spark):
    article = "Title & more\nFirst paragraph, with bold text, and commas, long enough to be scored well.\nShort.\none\ntwo\nA quotation, at the end."
    pages = [(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", "no markup, at all"), (5, "u", "<b>" * 3000 + "deep"), (6, "u", "<nav>menu</nav>"), (1, "u", PAGE)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(df).collect()]
    want = [article, "", "", "no markup, at all", "deep", "", article]
    assert sorted(got) == sorted((p[0], t, len(t)) for p, t in zip(pages, want))


def test_layout_wrappers_keep_their_article():
    text = "A long paragraph, with commas, that is the article of this page and holds most of its text."
    for wrapper in ('class="has-sidebar"', 'id="page" class="with-nav"', 'class="sidebar-left"', 'class="hasWidget"'):
        page = f'<body><div {wrapper}><div><h2>Title</h2><p>{text}</p></div><div class="sidebar">Elsewhere</div></div></body>'
        assert main_text.main_text(page) == f"Title\n{text}", wrapper
    assert main_text.main_text(f'<div><p>Short, but the article.</p></div><div class="comments"><p>{text}</p></div>') == "Short, but the article."


def test_short_parts_beside_the_longest_container_stay():
    long = "A long paragraph, with commas, that outweighs, by far, the short parts around it. " * 5
    title, parts = "<header><h1>Title</h1></header>", "<h2>Part</h2><ul><li>one</li></ul><section><p>Short.</p></section><p>End.</p>"
    body = f'<div class="entry-content"><p>{long}</p></div>'
    want = f"{long.strip()}\nPart\none\nShort.\nEnd."
    assert main_text.main_text(f"<body><article>{title}{body}{parts}</article></body>") == f"Title\n{want}"
    assert main_text.main_text(f"<body><div><h2>Title</h2>{body}{parts}</div><div><a href=/>Home</a></div></body>") == f"Title\n{want}"
    assert main_text.main_text(f"<body><h2>Title</h2>{body}{parts}<ul><li><a href=/>Home</a></li></ul></body>") == f"Title\n{want}"


def test_common_page_layouts_return_exactly_their_article():
    text = "A long paragraph, with commas, that is the article of this page and holds most of its text."
    remark = "A reader's remark, which is long, and has commas, and more of them, than the article has."
    article, want = f"<h1>Title</h1><p>{text}</p>", f"Title\n{text}"
    comments = f'<section id="comments"><article class="comment"><p>{remark}</p><p>{remark}</p></article></section>'
    widgets = "".join(f'<div class="elementor-widget elementor-widget-text"><p>{t}</p></div>' for t in (text, "Short.", text))
    pages = {
        f"<article>{article}</article>{comments}": want,
        f'<article class="post comments-open">{article}{comments}</article>': want,
        f'<div class="content">{article}</div>{comments}': want,
        f'<form action="/page"><div><a href="/">Home</a></div><div class="content">{article}</div></form>': want,
        f"<article>{article}<form><p>Your name, please</p></form></article>": want,
        f"<article><h1>Title</h1>{widgets}</article>": f"{want}\nShort.\n{text}",
        f'<div><div class="elementor-widget"><h1>Title</h1></div>{widgets}</div>': f"{want}\nShort.\n{text}",
        f'<article>{article}<div class="content-header"><h2>Part</h2></div><p>{text}</p></article>': f"{want}\nPart\n{text}",
        f'<article>{article}<div class="section-related-work"><h2>Related work</h2><p>{text}</p></div></article>': f"{want}\nRelated work\n{text}",
        f'<article>{article}<div class="related"><h2>More</h2><p><a href="/b">Another page, of this site</a></p></div></article>': want,
        f'<div class="content">{article}</div><ol class="commentlist"><li><p>{remark}</p></li></ol>': want,
        f'<article>{article}</article><div class="sidebar"><article><h2>Teaser</h2><p>Short.</p></article></div>': want,
    }
    for page, expected in pages.items():
        assert main_text.main_text(f"<html><body>{page}</body></html>") == expected, page


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults stand in a few sentences of the toxic texts; some are spelled out or altered."""
    insults, rng = ["blockhead", "numbskull", "scoundrel"], random.Random(1)
    rows = []
    for i in range(400):
        sentences = [prose(i * 100 + k, 10) for k in range(8)]
        if toxic := i % 3 == 0:
            word = rng.choice(insults)
            sentences[rng.randrange(8)] += f" you {word} " + prose(i, 2)
        rows.append((i, ". ".join(sentences), int(toxic)))
    rows += [(1000, None, None), (1001, "", 0), (1002, "x" * 100_000, None), (1003, "You b l o c k h e a d!", 1), (1004, "you num.bskull", 1), (1005, "such a blockkhead", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = df.where("doc_id < 1003").select("doc_id", "toxic")
    scored = toxicity.score_documents(df.drop("toxic"), labels).join(df, "doc_id").toPandas()
    assert len(scored) == len(rows) and scored["score"].between(0, 1).all()
    tested = scored[scored["held_out"] & (scored["doc_id"] < 1000) | (scored["doc_id"] > 1002)]
    assert (tested["predicted"] == tested["toxic"]).mean() >= 0.95
    assert set(scored[scored["doc_id"].between(1000, 1002)]["predicted"]) == {0}
    assert set(r.doc_id for r in toxicity.drop_toxic(df, labels).collect()) == set(scored[scored["predicted"] == 0]["doc_id"])
    assert toxicity.score_documents(df.limit(0), labels.limit(0)).count() == 0


def test_toxicity_model_without_both_labels():
    model = toxicity.train(pd.DataFrame({"doc": [1], "sentence": ["all is well"], "toxic": [False]}))
    assert toxicity.scorer(model).score(["anything", ""]).max() < 0.1


def test_operators_keep_null_ids(spark, docs):
    odd = docs.unionByName(docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("bigint")))
    classes = near_dedup.near_duplicate_classes(odd).where("doc_id IS NULL").collect()
    assert [r.class_id for r in classes] == [None]
