"""Main text of made-up pages with menus, adverts, comments and broken markup."""

from markbook.llm.page_templates import align, extract_text, main_text

SCHEMA = "page_id long, url string, html string, text string"


def page(article, i):
    return (
        f"<!DOCTYPE html><html><head><title>T {i}</title><script>var a='</p><article>';</script></head><body><header>Site</header><nav><ul><li>Menu {i}</li></ul></nav>"
        f'<!-- <article> --><div class="ad box">Buy {i}</div><article>{article}<div id="comments"><article class="comment">me too {i}</article></div></article>'
        f"<form>Mail <input></form><aside>Side</aside><footer>&copy; x</footer>"
    )


def test_articles(spark):
    rows = [(i, f"https://Host.example/{i}", page(f"<h1>Title&nbsp;{i}</h1><p>One <b>bold</b>\n text &amp; more<br>line {i}<p title='a > b'>last", i), None) for i in range(8)]
    rows += [
        (20, None, None, None),
        (21, "", "", None),
        (22, "http://one.example/", "<nav>menu</nav><p>No article &lt;here&gt;</p> tail < 5", None),
        (23, "no url", "<article><p>open", None),
        (None, "http://big.example", "<article>" + "<div>" * 3000 + "word " * 100_000 + "</article>", None),
        (7, "https://Host.example/7", rows[7][2], None),
    ]
    got = extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    text = {r.page_id: r.text for r in got}
    assert all(text[i] == f"Title {i}\nOne bold text & more\nline {i}\nlast" for i in range(8))
    assert text[20] == text[21] == "" and text[22] == "No article <here>\ntail < 5" and text[23] == "open"
    assert len(text[None]) == 499_999


def test_shared_texts_are_no_content_without_an_article(spark):
    rows = [(i, "http://h.example/", f"<div>Welcome to this site</div><div>news {i}</div>", None) for i in range(5)]
    assert {r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()} == {f"news {i}" for i in range(5)}


def test_omitted_end_tags():
    menu = "<nav><ul>" + "<li>entry" * 200 + "</ul></nav>"
    assert main_text(f"{menu}<article><p>story</article>", [], 1) == "story"
    assert main_text("<article><p class=notice>cookies<p>story<table><tr><td class=ad>buy<td>cell</table></article>", [], 1) == "story\ncell"


def test_names_that_only_contain_a_listed_word():
    story = '<div class="elementor-widget-text-editor"><p>story</p><p>Share this</p></div>'
    assert main_text(f'<body class="right-sidebar"><article>{story}</article>', [], 1) == "story\nShare this"
    assert main_text(f'<body class="sidebar">{story}', [(9, ["text Share this"])], 9) == "story"
    assert main_text(f"<article>{story}</article>", [(9, ["<article >", "text Share this"])], 9) == "story"
    assert main_text(f'<form id=page><div class="sidebar"><article>{story}</article>x</div></form>', [], 1) == "story\nShare this"


def test_long_shared_texts_are_no_content_without_an_article(spark):
    notice = "This site stores small files on your device. " * 20
    rows = [(i, "http://h.example/", f"<div>{notice}</div><div>news {i}</div>", None) for i in range(5)]
    assert {r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()} == {f"news {i}" for i in range(5)}


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_notice_inside_every_article_is_no_content(spark):
    def article(i):
        optional = "<p>Read on in our app</p>" if i % 3 else ""
        return f"<nav>Home</nav><article><h2>Summary</h2><p>story {i} of the day, told at some length</p>{optional}<p>All rights reserved</p><p>more on {i}</p></article>"

    rows = [(i, "http://h.example/", article(i), None) for i in range(12)]
    rows += [(i, "http://few.example/", article(i), None) for i in range(20, 24)]
    rows += [(i, "http://copies.example/", "<article><p>one text</p><p>on all pages</p></article>", None) for i in range(30, 45)]
    text = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    app = "Read on in our app\n"
    for i in range(12):
        assert text[i] == f"Summary\nstory {i} of the day, told at some length\n{app if i % 3 else ''}more on {i}"
    for i in range(20, 24):
        assert text[i] == f"Summary\nstory {i} of the day, told at some length\n{app if i % 3 else ''}All rights reserved\nmore on {i}"
    assert {text[i] for i in range(30, 45)} == {"one text\non all pages"}


def test_pages_are_aligned_with_nested_classes_in_order():
    template = [(9, ["a", "b", "c", "d"]), (6, ["x", "y"])]
    assert align(["a", "?", "b", "x", "?", "y", "c", "d"], template) == {0: 9, 2: 9, 3: 6, 5: 6, 6: 9, 7: 9}
    # One token stands in another place, one occurs twice, and two nested ones are turned round.
    assert align(["d", "a", "b", "y", "x", "c", "c"], template) == {1: 9, 2: 9, 3: 6}


def test_a_host_with_one_page_and_an_article_of_comments(spark):
    rows = [(1, "http://h.example/", "<div>Home</div><article><p>story</p></article><article class=reply>me too</article>", None)]
    assert [r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()] == ["story\nme too"]
