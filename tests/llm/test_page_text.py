"""Page extraction on made-up pages that the model was not trained on."""

import time

from civicdesk.llm.labelled_pages import PAGES
from civicdesk.llm.page_text import PageModel, default_model, extract_pages, page_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{x:1}</style></head><body><header><a href=/>Site name</a></header>
<nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class="ad">Cheap flights, book now.</div>
<article><h1>Fish &amp; chips</h1><p><b>Bold   start.<br><p>A longer paragraph, with a <a href=x>link</a> in it.&nbsp;Done.</p><script>var t="</p>";</script>
<p>Yes.</p></article><div id="comments"><p>Great article, I liked it very much, thanks for writing it.</p></div><footer>&copy; me</footer>"""


def test_article_of_an_unseen_page():
    want = "Fish & chips\n\nBold start.\n\nA longer paragraph, with a link in it. Done.\n\nYes."
    assert default_model().extract(PAGE) == want
    assert default_model().extract(PAGE[:PAGE.index("</article>")]) == want


def test_a_head_without_end_tag_ends_where_the_body_begins():
    want = default_model().extract(PAGE)
    for begin in ("", "<body>", "<noscript><img src=x></noscript><body class=b>"):
        assert default_model().extract(PAGE.replace("</head>", begin)) == want
    assert [b[0] for b in page_blocks("<head><title>T</title>\n<meta name=a> Plain text.<p>More.")] == ["Plain text.", "More."]


def test_only_block_elements_break_a_text():
    texts = lambda html: [b[0] for b in page_blocks(html)]
    assert texts("<p>H<big>2</big>O") == ["H2O"]
    assert texts("<p>a<strike>b</strike>c<ruby>d<rt>e</rt></ruby><picture><img></picture><x-note>f</x-note>") == ["abcdef"]
    assert texts("<p>if <math><mi>x</mi><annotation>\\x</annotation></math> so<svg><text>no</text></svg><button>go</button>.") == ["if x so."]
    assert texts("<div>a<section>b</section>c</div>") == ["a", "b", "c"]


def test_many_open_tags_take_time_in_proportion():
    start = time.process_time()
    assert len(page_blocks("<div class='a b'>x<b>" * 20_000)) == 20_000
    assert time.process_time() - start < 10


def test_labelled_pages_are_read_right_when_held_out():
    right = total = 0
    for i, page in enumerate(PAGES):
        blocks = page_blocks(page)
        labels = PageModel(PAGES[:i] + PAGES[i + 1:]).labels(blocks)
        total += len(blocks)
        right += sum(bool(a) == b[2] for a, b in zip(labels, blocks))
    assert right / total > 0.8


def test_odd_pages(spark):
    rows = [(1, None, 5), (2, "", 6), (3, "<p", 7), (4, "<nav><a>x</a></nav>", 8), (4, "<nav><a>x</a></nav>", 8)]
    got = extract_pages(spark.createDataFrame(rows, "page_id bigint, html string, text int"))
    assert got.columns == ["page_id", "text"] and [r.text for r in got.collect()] == [""] * 5
