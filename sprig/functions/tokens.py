"""Tokenizers for text metrics, as native Column expressions.

``v13a_tokens`` follows the mteval-v13a rules used by corpus BLEU:
ASCII punctuation is split off (the apostrophe, hyphen, period and comma
excepted), a period or comma is split off unless it sits between digits, and
a hyphen is split off after a digit.  ``alnum_tokens`` is the ROUGE rule:
lower-case, every character that is not an ASCII letter or digit becomes a
space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprig.functions.text import WS_CLASS

# ASCII punctuation split off by mteval-v13a: { | } ~ [ \ ] ^ _ ` space ! " # $ % &
# ( ) * + : ; < = > ? @ and /  (the apostrophe, comma, hyphen and period are handled apart).
V13A_PUNCT = r"([\x{7B}-\x{7E}\x{5B}-\x{60}\x{20}-\x{26}\x{28}-\x{2B}\x{3A}-\x{40}/])"
# HTML entities decoded before tokenizing, in this order.
V13A_ENTITIES = [("&quot;", '"'), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">")]


def _split_ws(c: Column) -> Column:
    return F.filter(F.split(c, WS_CLASS + "+"), lambda t: t != "")


def v13a_tokens(text, lowercase: bool = False) -> Column:
    """array<string> of mteval-v13a tokens."""
    c = F.col(text) if isinstance(text, str) else text
    c = F.coalesce(c, F.lit(""))
    c = F.replace(c, F.lit("<skipped>"), F.lit(""))
    c = F.replace(c, F.lit("-\n"), F.lit(""))
    c = F.replace(c, F.lit("\n"), F.lit(" "))
    for ent, ch in V13A_ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    c = F.concat(F.lit(" "), c, F.lit(" "))
    c = F.regexp_replace(c, V13A_PUNCT, " $1 ")
    c = F.regexp_replace(c, r"([^0-9])([\.,])", "$1 $2 ")
    c = F.regexp_replace(c, r"([\.,])([^0-9])", " $1 $2")
    c = F.regexp_replace(c, r"([0-9])(-)", "$1 $2 ")
    if lowercase:
        c = F.lower(c)
    return _split_ws(c)


def alnum_tokens(text) -> Column:
    """array<string> of lower-cased ASCII alphanumeric runs."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), "[^a-z0-9]+", " "), " "), lambda t: t != "")
