import io

import pytest

from partsledger.llm import pagetext, warc


def test_archived_pages_read_back_and_copies_are_revisits(spark, scratch_dir):
    page = "<p>" + "é" * 100
    rows = [(5, "http://a\r\nX: 1", page), (3, None, page), (-7, "u", "short"), (8, "u", "short"), (9, "u", None),
            (10, "u", page)]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, f"{scratch_dir}/warc", 50)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        5: ("revisit", 3), 3: ("response", None), -7: ("response", None), 8: ("response", None), 9: ("response", None),
        10: ("revisit", 3)}
    assert got[3].payload.decode() == page and got[3].url is None and got[9].payload_bytes == 0
    assert got[5].url == "http://a%0D%0AX:%201" and got[5].payload_bytes == 203


def test_one_task_fills_several_archives_without_losing_pages(spark, scratch_dir):
    rows = [(i, "u", f"{i} " * 100_000) for i in range(20)]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")).coalesce(1)
    archives = warc.write_archives(pages, f"{scratch_dir}/warc", 50)
    assert archives.count() > 2
    got = warc.read_archives(archives).collect()
    assert sorted((r.page_id, r.payload.decode()) for r in got) == [(i, html) for i, _, html in rows]


def test_damaged_records_are_refused():
    record = warc.format_record(1, "u", b"payload", "0" * 64, None)
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(record)
    with pytest.raises(ValueError, match="Content-Length"):
        warc.parse_record(record[:-5] + b"\r\n\r\n")
    out = io.BytesIO()
    warc.write_archive(out, iter([record] * 50), 1 << 20)
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_frames(io.BytesIO(out.getvalue()[:-3])))
    assert list(warc.read_frames(io.BytesIO(out.getvalue()))) == [record] * 50


def test_best_run_agrees_with_all_runs():
    scores = [-1.0, 2, -1, 3, -5, 3, 0.5, -1]
    first, last = pagetext.best_run(scores)
    assert sum(scores[first:last]) == max(sum(scores[a:b]) for a in range(9) for b in range(a, 9))
    assert pagetext.best_run([-1.0]) == (0, 0)


ARTICLE = "<nav><a href=x>Home page</a></nav><article><h1>Head &amp; title</h1><p>Some <b>bold</b>\n words<p>more<br>text" \
          "<form>sign up here</form><p>end</article><div class='reader comments'><p>I like it a lot</div><footer>(c)"


def test_main_text_of_marked_and_unmarked_pages(spark):
    longer = ARTICLE.replace("more", "more " * 50)
    weights = pagetext.fit_weights(spark.createDataFrame([(longer,), (None,), ("",)], "html string"))
    want = "Head & title\nSome bold words\nmore text\nend"
    assert pagetext.main_text(ARTICLE, weights) == want
    assert pagetext.main_text(ARTICLE.replace("article", "section"), weights) == want
    assert [pagetext.main_text(p, weights) for p in (None, "", "<p>", "<script>let a = 'text'</script>")] == [""] * 4
    assert pagetext.main_text("<article><p>" + "word " * 200_000, weights).count("word") == 200_000
    assert pagetext.fit_weights(spark.createDataFrame([], "html string")) == {"": 1.0}


def test_main_text_in_nested_wrappers_and_link_lists_of_other_templates(spark):
    links = "<ul><li><a href=x>first link</a></li><li><a href=y>second link</a></li></ul>"
    page = f"<body><nav>{links}</nav><div class=ad>buy this now</div><article><h1>Title</h1><p>{'word ' * 150}</article>"
    weights = pagetext.fit_weights(spark.createDataFrame([(page,)] * 50, "html string"))
    assert weights["div"] == weights["ul"] == weights["li"] == weights["a"] == -2 and 2 < weights[""] < 4
    text, listed = "<h1>Title</h1><p>Some text</p><p>and more</p>", "first link\nsecond link"
    menu = f"<div>{links}</div>"
    for depth in (1, 3, 10):
        nested = "<div>" * depth + text + "</div>" * depth
        assert pagetext.main_text(f"<body>{menu}{nested}{menu}", weights) == "Title\nSome text\nand more"
        assert pagetext.main_text(f"<body>{menu}<article>{links}{nested}{links}</article>{menu}", weights) == (
            f"{listed}\nTitle\nSome text\nand more\n{listed}")


def test_pages_without_marked_articles_wrapped_ones_and_broken_tags():
    import time

    wrapper = "<div class=wrap>"
    text = "\n".join(f"Paragraph {n} tells of {'many things and ' * n}more." for n in range(1, 9))
    body = "<h1>Heading</h1>" + "".join(f"<p>{line}</p>" for line in text.split("\n"))
    menu = "<ul class=menu>" + "<li><a href=/>A link</a></li>" * 20 + "</ul>"
    page = f"<body>{menu}<article>{body}</article><div class=promo>Buy {'now ' * 30}</div>{menu}"
    counts = {}
    for feature, content, other in pagetext.word_counts(page):
        counts[feature] = (content, other)
    weights = {"": 1.0, "ul": -2.0, "li": -2.0, "a": -2.0, "p": 2.0, "h1": 2.0} | {
        "<" + tag: -0.05 for tag in ("ul", "li", "a") if "<" + tag in counts}
    want = "Heading\n" + text
    assert pagetext.main_text(page, weights) == want
    for start in ('<div class="content has-sidebar">', "<div class=no-comments>", "<form action=/page>", wrapper):
        end = "</form>" if "form" in start else "</div>"
        assert pagetext.main_text(page.replace("<article>", f"{start}<article>").replace("</article>", f"</article>{end}"),
                                  weights) == want
        # Without the mark, the scores alone find the text.
        assert pagetext.main_text(page.replace("<article>", start).replace("</article>", end), weights) == want
    assert pagetext.main_text("<article><p class=share-price title=don't>It rose</article>", weights) == "It rose"
    assert pagetext.main_text("<article><p>Text<form><p>Your name</form><div class=cookie-banner>OK?</div>", weights) == "Text"
    for broken in ("<a ", "<script ", "<!", "<a b='"):
        began = time.monotonic()
        pagetext.main_text(broken * (1_000_000 // len(broken)), weights)
        assert time.monotonic() - began < 5
