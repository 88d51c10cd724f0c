"""HTML pages to text: main article text, with native expressions.

Main text is extracted with regular expressions in the JVM: scripts,
styles, comments, the head and navigation, header, footer, aside and form
blocks and advertising blocks are removed first; the article element is
preferred when present; the rest is cut into blocks at block-level tags, and
blocks that are mostly link text are dropped, however long or short.
Character references are decoded last, when no markup is left.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprig.functions.text import WS_CLASS, let, py_strip
from sprig.session import spread

# Elements whose whole content is never main text.
DROPPED_ELEMENTS = ["script", "style", "head", "nav", "header", "footer", "aside", "form", "noscript", "template"]
# Class or id words that mark advertising and page furniture.
FURNITURE_WORDS = ["ad", "ads", "advert", "advertisement", "banner", "promo", "sponsored", "cookie", "sidebar", "related"]
# Tags that start or end a text block.
BLOCK_TAGS = ["p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "br", "tr", "td", "th", "section", "article", "blockquote", "pre", "ul", "ol", "table"]


def decode_references(text: Column) -> Column:
    """Named (HTML 4) and numeric character references with a semicolon decoded once; all else stays."""
    codes = F.create_map(*[F.lit(x) for name, code in {**name2codepoint, "apos": 39}.items() for x in (name, code)])

    def decoded(part: Column) -> Column:
        """``part`` is what follows an ampersand."""

        def replace(name: Column) -> Column:
            code = (
                F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 8), 16, 10).cast("int"))
                .when(name.startswith("#"), F.substring(name, 2, 8).cast("int"))
                .otherwise(F.try_element_at(codes, name))
            )

            def character(code: Column) -> Column:
                known = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
                sign = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
                return F.when(known, F.concat(sign, F.substr(part, F.length(name) + 2))).otherwise(F.concat(F.lit("&"), part))

            return let(code, character)

        return let(F.regexp_extract(part, "^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,7});", 1), replace)

    def joined(parts: Column) -> Column:
        return F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), decoded), ""))

    return let(F.split(text, "&"), joined)


def main_text_column(html: Column, max_link_share: float = 0.5) -> Column:
    """Main article text, blocks separated by LF; null when no block qualifies."""
    c = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?s)<!--.*?-->", " ")
    # one pass removes every dropped element: the closing tag must name the same element
    c = F.regexp_replace(c, rf"(?is)<({'|'.join(DROPPED_ELEMENTS)})\b[^>]*>.*?</\1\s*>", " ")
    furniture = "|".join(FURNITURE_WORDS)
    c = F.regexp_replace(
        c, rf"""(?is)<(div|section|span|p)\b[^>]*\b(class|id)\s*=\s*["'][^"']*\b({furniture})\b[^"']*["'][^>]*>.*?</\1\s*>""", " "
    )


    def prefer_article(cleaned: Column) -> Column:
        article = F.regexp_extract(cleaned, r"(?is)<article\b[^>]*>(.*)</article\s*>", 1)
        return let(article, lambda a: F.when(a != "", a).otherwise(cleaned))

    # the cleaned page and its article are each computed once
    body = let(c, prefer_article)
    blocks = F.split(body, rf"(?i)</?(?:{'|'.join(BLOCK_TAGS)})\b[^>]*>")

    def block_text(b: Column) -> Column:
        link_text = F.array_join(F.regexp_extract_all(b, F.lit(r"(?is)<a\b[^>]*>(.*?)</a\s*>"), F.lit(1)), " ")
        text = py_strip(F.regexp_replace(decode_references(F.regexp_replace(b, r"<[^>]*>", " ")), WS_CLASS + "+", " "))

        def judge(pair: Column) -> Column:
            t, links = pair["t"], pair["links"]
            keep = (t != "") & (links <= F.length(t) * max_link_share)
            return F.when(keep, t)

        # the block's text and link length are computed once and then judged
        links = F.length(py_strip(F.regexp_replace(link_text, r"<[^>]*>", " ")))
        return let(F.struct(text.alias("t"), links.alias("links")), judge)

    kept = F.filter(F.transform(blocks, block_text), lambda t: t.isNotNull())
    return let(kept, lambda k: F.when(F.size(k) > 0, F.array_join(k, "\n")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, main_text (null when the page has no main text)."""
    return spread(pages).select("page_id", "url", main_text_column(F.col("html")).alias("main_text"))
