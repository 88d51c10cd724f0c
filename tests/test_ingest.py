"""Page files, HTML pages and PDF files as one corpus."""

import json
import os
import re
import tempfile
import zlib

import pytest

from sprig.functions.tokens import v13a_tokens
from sprig.operators.metrics import meteor_exact_pair
from sprig.plans import evaluation, synthesis
from sprig.sources.pdf import PlainPdf, decode_pages
from sprig.sources.tables import read_table


def make_pdf(pages, flate=True, broken=()):
    """A made-up file with one object per page and one per text, the pages stored last to first."""
    n, order = len(pages), list(range(len(pages)))[::-1]
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
    objects[2] = b"<< /Type /Pages /Count %d /Kids [%s] >>" % (n, b" ".join(b"%d 0 R" % (3 + order.index(i)) for i in range(n)))
    for place, i in enumerate(order):
        objects[3 + place] = b"<< /Type /Page /Parent 2 0 R /Resources << /Font << >> >> /Contents %d 0 R >>" % (3 + n + place)
        escaped = [re.sub(rb"([\\\\()])", rb"\\\1", line.encode("cp1252")) for line in pages[i].split("\n") if line]
        data = b"BT\n/F1 7 Tf\n" + b"\nT*\n".join(b"(" + line + b") Tj" for line in escaped) + b"\nET"
        data = zlib.compress(data) if flate else data
        data = b"?" + data[1:] if i in broken else data
        objects[3 + n + place] = b"<< /Length %d %s>>\nstream\n%s\nendstream" % (len(data), b"/Filter /FlateDecode " * flate, data)
    out, places = b"%PDF-1.4\n", []
    for number in sorted(objects):
        places.append(len(out))
        out += b"%d 0 obj\n%s\nendobj\n" % (number, objects[number])
    table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(places) + 1) + b"".join(b"%010d 00000 n \n" % at for at in places)
    return out + table + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF" % len(out)


TEXTS = ["First (page) \\ 7\nIt\u2019s 2\u20133 cm, caf\u00e9", "", "endobj stream (", "last"]


@pytest.mark.parametrize("flate", [True, False])
def test_pdf_texts_come_back(flate):
    assert list(PlainPdf().pages(make_pdf(TEXTS, flate))) == TEXTS


def test_octal_signs_and_joined_lines():
    line = rb"\101\53\0501\051\n" + b"\\\nb"
    content = make_pdf(["x" * len(line)], flate=False).replace(b"x" * len(line), line)
    assert list(PlainPdf().pages(content)) == ["A+(1)\nb"]


def test_failed_files_and_pages_have_a_reason(spark):
    files = [(1, "a.b.pdf", make_pdf(TEXTS, broken=[2])), (2, "a.b.pdf", b"<html>"), (3, "c.pdf", b""), (4, "d.pdf", None), (5, "e.pdf", b"%PDF-1.4 cut")]
    rows = decode_pages(spark.createDataFrame(files, "file_id long, file_name string, content binary")).collect()
    assert sorted((r.title, r.html) for r in rows if r.html is not None) == [(f"a.b - {i:04d}", TEXTS[i]) for i in (0, 1, 3)]
    assert sorted((r.url, -1 if r.page is None else r.page) for r in rows if r.error) == [("a.b.pdf", -1), ("a.b.pdf", 2), ("c.pdf", -1), ("d.pdf", -1), ("e.pdf", -1)]


def test_character_references(spark):
    from sprig.operators.html import extract_main_text

    html = "<p>1 &lt; 2 &amp;amp; 3&nbsp;&#8211;&#x20;4 &eacute;&hellip; &unknown;</p><p>&nbsp;</p>"
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert extract_main_text(pages).first().main_text == "1 < 2 &amp; 3 \u2013 4 \u00e9\u2026 &unknown;"


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_methods_compared_item_by_item(spark, data_dir, part):
    folder = f"{data_dir}/{part}"
    pairs = evaluation.scored_pairs(read_table(spark, folder, "predictions"), read_table(spark, folder, "test_items"))
    scores = {}
    for r in pairs.select("*", v13a_tokens("prediction").alias("p"), v13a_tokens("reference").alias("r")).collect():
        scores.setdefault((r.model, r.test_set), {}).setdefault(r.method, {})[r.example_id] = meteor_exact_pair([w.lower() for w in r.p], [w.lower() for w in r.r])
    want = {}
    for run, methods in scores.items():
        for a in methods:
            for b in methods:
                gains = [methods[b][i] - methods[a][i] for i in methods[a].keys() & methods[b].keys()]
                if a < b and gains:
                    wins = sum(g < -1e-9 for g in gains), sum(g > 1e-9 for g in gains)
                    want[(*run, a, b)] = (len(gains), *wins, len(gains) - sum(wins), sum(gains) / len(gains))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in evaluation.method_head_to_head(spark, folder).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_preference_prompts_and_eval_items(spark, data_dir, part):
    splits = {r.example_id: r for r in synthesis.preference_splits(spark, f"{data_dir}/{part}").collect()}
    items = synthesis.preference_eval_set(spark, f"{data_dir}/{part}").collect()
    held_out = {k: (r.prompt, r.chosen.strip()) for k, r in splits.items() if r.split == "test" and (r.chosen or "").strip()}
    assert {r.example_id: (r.question, r.reference) for r in items} == held_out and len(items) == len(held_out)
    prompts = {}
    for r in splits.values():
        counts = prompts.setdefault(r.prompt, [0, 0, 0, 0])
        counts[0] += 1
        counts[1 + ("train", "validation", "test").index(r.split)] += 1
    assert sorted(map(repr, ((r[0], list(r[1:])) for r in synthesis.distinct_prompts(spark, f"{data_dir}/{part}").collect()))) == sorted(map(repr, prompts.items()))
