"""Quality rules, URL filters, shards, pages, chats and the word model.

URLs, pages and dialogues are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wayfarer.llm import chat, page_text, quality, sharding, url_filter, word_model


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force(docs, texts, nothing):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality.measure(docs).select(*names).collect()
    assert sorted(map(tuple, found)) == sorted(_counts(t) for _, t, *_ in texts)
    good = quality.keep_good_documents(docs)
    assert good.columns == docs.columns and 0 < good.count() < len(texts)
    assert quality.keep_good_documents(nothing).count() == 0


def test_cutoffs_follow_each_source(spark):
    def row(source, i):
        sign = " |" if source == "tables" or i == 0 else ""
        return (f"{source}{i}", " ".join(f"w{i}v{k}{sign}" for k in range(60)), "en", source)

    docs = spark.createDataFrame([row(s, i) for s in ("tables", "prose") for i in range(150)], "id string, text string, lang string, source string")
    measured = quality.measure(docs)
    judged = quality.judge(measured, quality.fit_cutoffs(measured))
    assert [r.id for r in judged.where("NOT kept").collect()] == ["prose0"]


def _kept_by_symbols(spark, symbols):
    """Which texts of 100 words are kept, given how many of them are symbols."""
    rows = [(i, " ".join(["|"] * n + [f"w{i}v{k}" for k in range(100 - n)]), "en", "s") for i, n in enumerate(symbols)]
    measured = quality.measure(spark.createDataFrame(rows, "id long, text string, lang string, source string"))
    # Symbols side by side are repeated words too; only their share matters here.
    measured = measured.withColumns({"n_repeat_words": F.lit(0), "repeat_share": F.lit(0.0)})
    return {r.id for r in quality.judge(measured, quality.fit_cutoffs(measured)).where("kept").collect()}


def test_few_symbols_stand_out_where_there_are_none(spark):
    assert _kept_by_symbols(spark, [9, 1] + [0] * 148) == set(range(1, 150))


def test_junk_in_a_third_of_a_source_does_not_raise_its_cutoff(spark):
    assert _kept_by_symbols(spark, [30] * 50 + [0] * 100) == set(range(50, 150))


def test_rules_and_character_models(spark):
    urls = [f"http://good{i}.org/story/{i}" for i in range(60)] + [f"http://x{i}.com/de/win-cash-{i}" for i in range(60)]
    odd = [None, "", "no scheme", "HTTP://A.Example.ORG/es/1?x", "http://q.com?p=/fr/", "http://example.org/en/12#a"]
    new = ["http://good.net/story/5", "http://x7.net/de/win-cash-7"]
    pages = spark.createDataFrame([(u,) for u in urls + odd + new], "url string")
    found = {r.url: r for r in url_filter.judge_urls(pages).collect()}
    assert [(found[u].host, found[u].path, found[u].rule) for u in odd] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.org", "/es/1", "example.org/es/"),
        ("q.com", "", None), ("example.org", "/en/12", "example.org/en/1"),
    ]
    assert [found[u].verdict for u in new] == ["allow", "block"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_shards_have_equal_counts_and_the_same_mixture(spark, docs, texts, nothing):
    rows = [(i, "t", "big" if i % 4 else "small") for i in range(1001)]
    dealt = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 8).toPandas()
    sizes = dealt.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(x.slot) == list(range(len(x))) for _, x in dealt.groupby("shard"))
    small = dealt[dealt.doc_id % 4 == 0].groupby("shard").size()
    assert small.max() - small.min() <= 2
    assert sharding.assign_shards(docs).count() == len(texts) and sharding.assign_shards(nothing).count() == 0


def test_main_text_of_a_page(spark):
    html = """<html><body class="has-sidebar"><header>Site</header><div id=cookie-notice>We use cookies, many.</div>
    <div class="wrap"><main><h1>Title</h1><div><p>One, two &amp; three. <a href=x>link</a> &nbsp;more<p>Next</div>
    <ul><li>item<li>b</ul><script>var a = "<p>no</p>"</script><form>Name</form></main><aside>side</aside>
    <section id="comments"><p>Great, great, great, I liked it, so much</p></section></div><footer>f</footer></body></html>"""
    assert page_text.main_text(html) == "Title One, two & three. link more Next item b"
    pages = spark.createDataFrame([(1, html), (2, None), (3, "<p"), (4, "<div>" * 5000 + "deep")], "page_id long, html string")
    found = {r.page_id: r.text for r in page_text.extract_texts(pages).collect()}
    assert found[2] == "" and found[4] == "deep"


def test_an_article_in_a_wrapper_with_a_misleading_name_is_found():
    article = "<h1>Title</h1>" + "<p>One, two, three and more.</p>" * 3
    text = "Title" + " One, two, three and more." * 3
    side = '<div class="sidebar"><p>Other things</p></div>'
    for start, end in (('<div class="page has-sidebar">', "</div>"), ("<form id=aspnet>", "</form>")):
        assert page_text.main_text(f"<body>{start}<div>{article}</div>{side}{end}</body>") == text
    talk = '<div id="comments">' + "<p>Great, great, great</p>" * 30 + "</div>"
    assert page_text.main_text(f"<article>{article}{talk}</article>") == text
    assert page_text.main_text('<p>Before <span class="share">Share</span> after</p>') == "Before after"


def test_short_sections_beside_the_longest_one_are_kept():
    long = "<p>One, two, three, four, five, six and more.</p>" * 20
    links = '<div><a href="/a">Other page</a> <a href="/b">Another page</a></div>'
    found = page_text.main_text(f"<body><div><p>First</p></div><div>{long}</div><div><p>Last</p></div>{links}</body>")
    assert found.startswith("First One") and found.endswith("more. Last")


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yes"), (1, 2, "bob", "Yes"), (1, 300, "ann", None), (None, None, None, "x")]
    found = chat.rotate_speakers(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    by = {(r.conv_id, r.speaker, r.part): r for r in found}
    assert len(by) == len(found) == 5
    first = by[1, "bob", 0]
    assert first.text == "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
    assert [first.text[s.start : s.end] for s in first.learned] == ["Yes<|im_end|>\n"]
    assert by[None, "unknown", 0].n_turns == 1


def test_table_draws_follow_the_weights():
    drawn = word_model.draw_tables(np.full(20_000, 2), np.full(20_000, 0.2), np.random.default_rng(1))
    assert abs((drawn == 2).mean() - 0.2 / (0.2 + 1 - word_model.DISCOUNT)) < 0.02
    many = word_model.draw_tables(np.array([0, 1, 5000]), np.full(3, 0.5), np.random.default_rng(1))
    assert many[0] == 0 and many[1] == 1 and 1 <= many[2] < 5000


def test_word_model_beats_word_counts_on_held_out_texts(spark, docs, texts, nothing):
    draw = np.random.default_rng(4)
    follows = draw.integers(0, 30, (30, 2))
    rows = []
    for i in range(400):
        words = [0]
        for _ in range(80):
            words.append(int(follows[words[-1], draw.integers(0, 2)]))
        rows.append((i, " ".join(f"W{w}" for w in words)))
    found = word_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").toPandas()
    assert found.score.sum() > 0.7 * found.base_score.sum()
    assert word_model.score_texts(docs).count() == len(texts)
    assert word_model.score_texts(nothing).count() == 0
