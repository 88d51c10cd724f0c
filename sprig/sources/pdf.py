"""PDF files to one record per page.

Files come from a table or the ``binaryFile`` source (one row per file, in
parallel) and are decoded by ``mapInPandas``; the decoder is built once per
task.  A file or page that fails becomes a row with an error instead of
stopping the job.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprig.session import ship_package

PAGES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class PlainPdf:
    """Reads the text of simple PDF files: one flat page tree, whole text lines as literal strings in WinAnsi encoding.

    Content streams are plain or Flate-compressed.  Anything else needs a decoder of its own with the same ``pages``.
    """

    _STRING = re.compile(rb"\(((?:[^\\()]|\\.)*)\)\s*Tj", re.S)
    _ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
    #: What the letters after a backslash stand for; a line end after it joins two lines.
    _SIGNS = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}

    def pages(self, content: bytes) -> Iterator[str | Exception]:
        """The text of each page in reading order, or what went wrong with it."""
        if not content.startswith(b"%PDF-"):
            raise ValueError("not a PDF file")
        table = content.rindex(b"xref", 0, content.rindex(b"startxref"))
        places = [int(at) for at, kind in re.findall(rb"(\d{10}) \d{5} ([nf])", content[table:])]
        tree = next(body for at in places[1:] if b"/Kids" in (body := self._header(content, at)))
        for number in re.findall(rb"(\d+) \d+ R", tree[tree.index(b"/Kids") : tree.index(b"]", tree.index(b"/Kids"))]):
            try:
                page = self._header(content, places[int(number)])
                yield self._text(content, places[int(re.search(rb"/Contents (\d+)", page)[1])])
            except Exception as e:
                yield e

    @staticmethod
    def _header(content: bytes, at: int) -> bytes:
        return re.compile(rb".*?(?=stream|endobj)", re.S).match(content, at)[0]

    def _text(self, content: bytes, at: int) -> str:
        header = self._header(content, at)
        start = re.compile(rb"stream\r?\n").match(content, at + len(header)).end()
        data = content[start : start + int(re.search(rb"/Length (\d+)", header)[1])]
        if b"/FlateDecode" in header:
            data = zlib.decompress(data)
        return "\n".join(self._ESCAPE.sub(self._sign, line).decode("cp1252", "replace") for line in self._STRING.findall(data))

    def _sign(self, found: re.Match) -> bytes:
        sign = found[1]
        return bytes([int(sign, 8) & 255]) if sign.isdigit() and sign < b"8" else self._SIGNS.get(sign, sign)


def decode_pages(files: DataFrame, decoder_factory: Callable = PlainPdf) -> DataFrame:
    """title, url, html, page, error: one row per page (zero-based) of every file in ``file_name`` and ``content``.

    ``title`` is the file stem, ``" - "`` and the four-digit page number; ``url`` is the file name; ``html`` holds the
    page's extracted text.  A page that fails has an error instead of text, a file that fails one row without a page.
    """
    ship_package(files.sparkSession)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = decoder_factory()
        reason = lambda e: f"{type(e).__name__}: {e}"
        for pdf in batches:
            for name, content in zip(pdf["file_name"], pdf["content"]):
                try:
                    found = list(decoder.pages(bytes(content or b"")))
                    rows = [(name, i, None, reason(t)) if isinstance(t, Exception) else (name, i, t, None) for i, t in enumerate(found)]
                except Exception as e:
                    rows = [(name, None, None, reason(e))]
                yield pd.DataFrame(rows, columns=["file_name", "page", "text", "error"]).astype({"page": "Int32"})

    pages = files.select("file_name", "content").mapInPandas(decode, PAGES)
    stem = F.regexp_replace("file_name", r"\.[^.]*$", "")
    return pages.select(
        F.when(F.col("page").isNotNull(), F.concat(stem, F.lit(" - "), F.format_string("%04d", "page"))).alias("title"),
        F.col("file_name").alias("url"),
        F.col("text").alias("html"),
        "page",
        "error",
    )


def read_pdf_pages(spark: SparkSession, path: str, decoder_factory: Callable = PlainPdf, glob: str = "*.pdf") -> DataFrame:
    """:func:`decode_pages` of every PDF file under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return decode_pages(files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"), decoder_factory)
