"""Main text of small pages, and the stages from documents to sequences."""

import random

import pytest

import corpus_pipeline
from capsight.llm.html_text import WINDOW, extract_text, main_text, text_blocks
from tests.llm.corpus import documents, odd_texts, sentence

FRAME = "<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>{}<footer>&copy; x</footer></body></html>"


@pytest.mark.parametrize("body, text", [
    ("<article><h1>A &amp; B</h1><p>one\n  two<p>three<br>four</article>", "A & B\none two\nthree four"),
    ("<article><p>one</p><div class='ad'>buy</div><aside>see</aside><form>name</form><script>x<1</script><p>two</p></article>", "one\ntwo"),
    ("<div id='comments'><p>a reader's long opinion on it</p></div><article><p>short</p></article>", "short"),
    ("<div><h2>Title</h2><p>No article element here.</p><p>But text.</p></div><div class='sidebar'>links</div>", "Title\nNo article element here.\nBut text."),
    ("<div><p>first part</p><ul class='related'><li>a<li>b<li>c<li>d</ul><p>the second part</p></div>", "first part\nthe second part"),
    ("<article><p>one</p></article><form><p>a<p>b<p>c<p>d</form><article><p>and two</p></article>", "one\nand two"),
    ("<div class='content has-sidebar comments-open'><p>whole text</p></div>", "whole text"),
    ("<div class='sidebar'><p>links</p><article><p>whole text</p></article></div>", "whole text"),
    ("<div><p>a text without an article element</p></div><div id='comments'><article class='comment-body'><p>nice</p></article></div>", "a text without an article element"),
    ("", ""),
])
def test_main_text(body, text):
    assert main_text(FRAME.format(body)) == text


def test_blocks_are_those_of_a_plain_scan():
    pick = random.Random(3)
    for n in [0, 1, 2, *range(3, 60)]:
        lengths = [pick.choice([0, 0, 0, 0, 7]) for _ in range(n)]
        inside = [any(lengths[i : i + WINDOW]) for i in range(n)]
        expected = [i for i in range(n) if inside[i]]
        blocks = text_blocks(lengths)
        assert [i for start, end in blocks for i in range(start, end)] == expected
        assert all(end < start for (_, end), (start, _) in zip(blocks, blocks[1:]))


def test_line_blocks_find_the_text_without_article_elements():
    rows = "".join(f"<p>sentence {i} of the story.</p>" for i in range(5))
    ads = "".join(f"<div class='ad'>offer {i}</div>" for i in range(5))
    page = FRAME.format(f"<article><h1>Story</h1>{rows}{ads}{rows}</article><div class='sidebar'><p>more</p></div>")
    assert main_text(page).count("\n") == 10
    assert main_text(page.replace("article", "div")) == main_text(page)


def test_unmatched_end_tags():
    assert main_text("<div>" * 3000 + "<p>text" + "</b></i>" * 50_000 + " goes on") == "text goes on"


def test_odd_pages(spark):
    whole = "<article>" + "".join(f"<p>paragraph {i}</p>" for i in range(20_000)) + "</article>"
    pages = spark.createDataFrame([(1, None, "clash"), (2, "", "clash"), (3, "<p>open <b>tags", None), (4, whole, None), (4, whole, None)], "page_id long, html string, text string")
    rows = sorted((r["page_id"], r["text"].count("\n"), r["text"][:9]) for r in extract_text(pages).collect())
    assert rows == [(1, 0, ""), (2, 0, ""), (3, 0, "open tags"), (4, 19_999, "paragraph"), (4, 19_999, "paragraph")]
    assert extract_text(pages.where("false")).collect() == []


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    clean = [sentence(i, 80, 3000) for i in range(60)]
    near = clean[0] + " and some"
    texts = odd_texts() + clean + [clean[1], near]
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    left = [r["text"] for r in kept.collect()]
    assert len(set(left)) == len(left) and None not in left and "..." not in left
    assert set(clean[1:]) <= set(left) and (clean[0] in left) + (near in left) == 1
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").count() == 0
    assert packed.count() > 0


def test_pipeline_of_nothing_is_empty(spark, tmp_path):
    documents(spark, ["x"]).where("false").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
