"""Main texts of small invented sites."""

from tableaudit.llm.site_style_tree import main_text, page_texts

MENU = '<nav><a href="/a">Home</a> <a href="/b">News</a></nav>'


def _texts(spark, pages):
    rows = [(i, url, html, "clash") for i, (url, html) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in page_texts(frame).collect()}
    assert all(r.n_chars == len(r.text) and r.url == pages[i][0] for i, r in got.items())
    return [got[i].text for i in range(len(pages))]


def test_marked_articles(spark):
    page = (
        f"<html><head><title>t</title><style>p{{}}</style></head><body>{MENU}<script>var t='</p>';</script><div class=ad>Buy</div>"
        "<article><h1>A &amp;  B</h1><p>One<br>two <b>thr</b>ee &lt;p&gt; &#233;&nbsp;x<p>Next</p><form>Mail</form>"
        "<div class='comments'><p>First!</p></div></article><aside>Side</aside><footer>&copy; x</footer></body></html>"
    )
    assert _texts(spark, [("https://a.org/1", page), ("https://a.org/2", None), (None, ""), ("x", "plain &amp; simple"), (None, page)]) == [
        "A & B\nOne two three <p> é x\nNext", "", "", "plain & simple", "A & B\nOne two three <p> é x\nNext",
    ]


def test_branches_that_a_site_repeats_are_cut(spark):
    pages = [
        (f"https://site.org/{i}", f"<body><div class=top>Welcome to the site</div><div class=text><p>Story {i}</p><p>More {i * 7}</p></div><div class=low>All rights</div></body>")
        for i in range(12)
    ]
    pages.append(("https://alone.org/", "<div class=top>Only page</div>"))
    assert _texts(spark, pages) == [f"Story {i}\nMore {i * 7}" for i in range(12)] + ["Only page"]


def test_repeated_lines_of_an_article_stay(spark):
    # Made-up recipes, all with the same headings and one common ingredient.
    pages = [
        (
            f"https://food.org/{i}",
            f"<p class=hello>Welcome, cook {i % 2}</p><article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>Thing {i * 3}</li><li>salt</li></ul>"
            f"<h2>Method</h2><p>Stir {i} times.</p><p>Print this page</p></article>",
        )
        for i in range(12)
    ]
    texts = _texts(spark, pages)
    for i, text in enumerate(texts):
        assert text.split("\n")[-6:] == [f"Dish {i}", "Ingredients", f"Thing {i * 3}", "salt", "Method", f"Stir {i} times."]


def test_small_sites_follow_the_same_rule(spark):
    pages = [(f"https://small.org/{i}", f"<div class=top>Welcome</div><div class=text><p>Story {i}</p></div>") for i in range(3)]
    assert _texts(spark, pages) == [f"Story {i}" for i in range(3)]


def test_class_words_inside_an_article_cut_no_part_of_it():
    parts = (
        '<div class="related-work"><p>Earlier work</p></div><section id="search-methods"><p>How we searched</p></section>'
        '<figure class="banner"><figcaption>The river</figcaption></figure><p>So <math><mi>x</mi></math> is small</p>'
    )
    assert main_text(f"<article><p>Start</p>{parts}</article>", None) == "Start\nEarlier work\nHow we searched\nThe river\nSo x is small"


def test_the_tree_also_judges_pages_with_articles(spark):
    pages = [
        (
            f"https://site.org/{i}",
            f"<div class=text><p>Story {i}</p><p>More {i * 7}</p></div><article class=card>See what else is new</article>"
            f"<article><p>Part {i}</p><p>Write to us now</p></article>",
        )
        for i in range(12)
    ]
    # Copies of a page don't make its text one that the site repeats.
    pages += [("https://copies.org/", "<article><p>Same story</p></article>")] * 6
    assert _texts(spark, pages) == [f"Story {i}\nMore {i * 7}\nPart {i}" for i in range(12)] + ["Same story"] * 6


def test_a_word_in_a_tag_does_not_cut_the_article():
    text = "<p>The long story of this page</p>"
    for page in (
        f'<body class="post has-sidebar"><article>{text}</article></body>',
        f'<body class="search">{text}</body>',
        f'<div class="comments-open"><main>{text}</main></div>',
        f'<article class="related post">{text}</article>',
        f'<article style="overflow:hidden" data-role="menu">{text}</article>',
        f'<div aria-hidden="false">{text}</div>',
        f'<form class="search">{text}</form><nav>Home</nav>',
        f'<article>{text}</article><div class="comments"><article>{"Nice. " * 10}</article></div>',
        f'<article>{text}</article><div hidden><p>{"Unseen. " * 10}</p></div>',
    ):
        assert main_text(page, None) == "The long story of this page", page


def test_empty_table(spark):
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
