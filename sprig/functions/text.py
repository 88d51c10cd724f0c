"""String Column functions.

All run as built-in JVM expressions.  "Strip" follows Python's ``str.strip``:
the class below is every code point for which ``str.isspace`` is true.
Spark's ``trim`` removes only spaces, so it is never used for that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that Python's str.isspace() treats as white space, as a regex class
# usable by both Java and RE2 regex engines.
WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

RIGHT_SINGLE_QUOTE = "’"
NO_BREAK_SPACE = " "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same code points as WS_CLASS, listed one by one, for the native trim.
WS_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def py_strip(c) -> Column:
    """Remove leading and trailing Unicode white space, like ``str.strip()``.

    Spark's ``trim`` with an explicit character set strips any of those
    characters from both ends, without a regular expression.
    """
    return F.trim(_col(c), F.lit(WS_CHARS))


def normalize_newlines(c) -> Column:
    """CRLF and lone CR become LF."""
    return F.regexp_replace(_col(c), "\\r\\n?", "\n")


def normalize_text(c, nbsp: str = "delete") -> Column:
    """U+2019 becomes an apostrophe; U+00A0 is deleted or becomes a space."""
    if nbsp not in ("delete", "space"):
        raise ValueError("nbsp must be 'delete' or 'space'")
    col = F.translate(_col(c), RIGHT_SINGLE_QUOTE, "'")
    if nbsp == "delete":
        return F.translate(col, NO_BREAK_SPACE, "")
    return F.translate(col, NO_BREAK_SPACE, " ")


def is_blank(c) -> Column:
    """True for null or a string that is empty after stripping."""
    col = _col(c)
    return col.isNull() | (py_strip(col) == "")


def fill_template(template: str, placeholder: str, value) -> Column:
    """Literal substitution of every ``placeholder`` in ``template``.

    The template is split once on the driver; the value is never interpreted,
    and other braces in the template stay as they are.
    """
    parts = template.split(placeholder)
    pieces: list[Column] = [F.lit(parts[0])]
    for part in parts[1:]:
        pieces.append(F.coalesce(_col(value), F.lit("")))
        pieces.append(F.lit(part))
    return F.concat(*pieces)


def extract_answer(output, question, marker: str = "Answer: ") -> Column:
    """Stripped text after the first ``marker``; else the output with every copy of the question removed."""
    out = _col(output)
    q = _col(question)
    pos = F.instr(out, marker)
    # the lazy prefix makes the group start right after the first marker
    after_first = F.regexp_extract(out, "(?s)\\A.*?" + _quote(marker) + "(.*)\\z", 1)
    without_q = F.when(q.isNull() | (q == ""), out).otherwise(F.replace(out, q, F.lit("")))
    return F.when(pos > 0, py_strip(after_first)).otherwise(py_strip(without_q))


def _quote(s: str) -> str:
    """Quote a literal for a Java regex."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def quote_regex(s: str) -> str:
    return _quote(s)


def extract_field(c, key: str = "Response") -> Column:
    """Lenient JSON field: text after the last ``"key":`` up to the first ``}``, stripped, quotes removed."""
    col = _col(c)
    token = f'"{key}":'
    after = F.when(F.instr(col, token) > 0, F.substring_index(col, token, -1)).otherwise(col)
    head = F.substring_index(after, "}", 1)
    return F.replace(py_strip(head), F.lit('"'), F.lit(""))


def clean_action(c, stop: str = "</s>", keep_stop: bool = False) -> Column:
    """Drop up to three leading LF, cut at the first stop string (optionally keeping it)."""
    col = F.regexp_replace(_col(c), "\\A\\n{1,3}", "")
    cut = F.substring_index(col, stop, 1)
    if keep_stop:
        return F.when(F.instr(col, stop) > 0, F.concat(cut, F.lit(stop))).otherwise(col)
    return cut


def normalize_yes_no(c) -> Column:
    """'Yes.' if the lower-cased text contains 'yes', else 'No.' if it contains 'no', else 'Invalid Question.'."""
    low = F.lower(_col(c))
    return (
        F.when(low.contains("yes"), F.lit("Yes."))
        .when(low.contains("no"), F.lit("No."))
        .otherwise(F.lit("Invalid Question."))
    )


def extract_between(c, start: str, end: str, last: bool = False) -> Column:
    """Text between the first ``start`` and the next ``end`` (or the last ``end`` when ``last``)."""
    lazy = "" if last else "?"
    return F.regexp_extract(_col(c), f"(?s){_quote(start)}(.*{lazy}){_quote(end)}", 1)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound lambda variable.

    Inside higher-order functions an expression that is referenced several
    times is evaluated at every reference; binding it first keeps the work
    linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
