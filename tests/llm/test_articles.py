import pytest

from sprig.llm.articles import extract_articles, main_text

PARA = "Water the fern once the top of the soil feels dry, and let the rest drain away. " * 3

# The pages are made up for these tests.
PAGES = {
    "marked": (
        f"<html><head><title>T</title><script>if (a<b) x='</p>'</script></head><body><nav><a href=/>Home</a></nav><article><h1>Fern &amp; soil</h1><p>{PARA}<br>More\n  text.<p>Short.</article><footer>&copy; us</footer>",
        f"Fern & soil\n{' '.join(PARA.split())} More text.\nShort.",
    ),
    "unmarked": (
        f"<body><ul><li><a href='/a'>One</a><li><a href='/b'>Two</a><li><a href='/c'>Three</a><li><a>Four</a></ul><div id=main><h2>Ferns</h2><p>{PARA}</p><p>They like <a href='/s'>shade</a>.</p></div><div class='comments'><p>{PARA}</p></div><div class=\"cookie-notice\">We use cookies.</div></body>",
        f"Ferns\n{' '.join(PARA.split())}\nThey like shade.",
    ),
    "noise inside": (f"<main><p>A b.</p><aside>{PARA}</aside><form><p>Mail?</p></form><div class='ad box'>Buy <div>now</div></div><p>C d.</p></main><p>{PARA}</p>", "A b.\nC d."),
    "cut off": ("<article><p>One &lt; two</p><p>Three <b", "One < two\nThree"),
    "plain": ("Only words,  no markup", "Only words, no markup"),
    "links only": ("<ul><li><a href=x>One</a></ul>", ""),
    "class with hidden in it": ("<article><div class='overflow-hidden'><p>A b.</p></div><p hidden>No.</p><p class=hidden>No.</p><p>C d.</p></article>", "A b.\nC d."),
    "topics named like noise": ("<article><h2 id=related-plants>Kin</h2><section id='social-behaviour'><p>A b.</p></section><div class='share-buttons'>Post</div></article>", "Kin\nA b."),
    "text in a block named like noise": (f"<article><h1>Ferns</h1><div class=menu><p>{PARA}</p><div class=share>Post</div></div></article>", f"Ferns\n{' '.join(PARA.split())}"),
    "short end after a long paragraph": (f"<body><ul><li><a href=/>Home</a></ul><p>{PARA * 9}</p><ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul><p>{PARA[:100]}</p><ul><li><a href=d>Four</a></ul>", f"{' '.join((PARA * 9).split())}\nOne\nTwo\nThree\n{PARA[:100].strip()}"),
    "menu that never ends": (f"<body><nav><ul><li><a href=/>Home</a></ul><div><h1>Ferns</h1><p>{PARA}</p></div><footer>Us, 2024</footer>", f"Ferns\n{' '.join(PARA.split())}"),
    "menu that never ends before a marked article": ("<nav><a href=/>Home</a><article><p>A b.</p></article><footer>Us</footer>", "A b."),
    "teasers in article": (f"<div><h1>Ferns</h1><p>{PARA * 2}</p></div><article><a href=a>Moss</a><p>Soft.</p></article><article><a href=b>Ivy</a><p>Tall.</p></article>", f"Ferns\n{' '.join((PARA * 2).split())}"),
    "several articles": (f"<p>Hello there.</p><article><p>{PARA}</p></article><p>Buy now.</p><article><p>Short.</p></article>", f"{' '.join(PARA.split())}\nShort."),
    "linked heading": (f"<ul><li><a href=/>Home</a></ul><h1><a href=/f>Ferns</a></h1><p>{PARA}</p>", f"Ferns\n{' '.join(PARA.split())}"),
    "hidden inside a line": ("<article><p>A <span hidden>x <span>y</span> z</span>b <i style='display: none'>no</i>c.</p><p hidden>No.<p>D.</article>", "A b c.\nD."),
    "linked": ("<article><p><a href=x>A linked line.</a></p></article>", "A linked line."),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, want = PAGES[name]
    assert main_text(html) == want


def test_pages_without_html_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "u", None, "x"), (None, None, "", "x"), (2, "v", "<article>a", "x"), (2, "v", "<article>a", "x")], "page_id long, url string, html string, text string")
    assert sorted((r.page_id or 0, r.text) for r in extract_articles(df).collect()) == [(0, ""), (1, ""), (2, "a"), (2, "a")]
    assert extract_articles(df.limit(0)).count() == 0
