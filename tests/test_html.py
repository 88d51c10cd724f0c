from pyspark.sql import functions as F

from sprig.operators.html import main_text_column


def test_main_text_drops_furniture(spark):
    # a made-up page: a script holding "</p>", navigation, an ad and an article
    html = (
        '<html><head><title>T</title><script>var t="</p>";</script></head><body>'
        '<nav><a href="/x">Home page link</a></nav><div class="ad">Buy cheap stuff right now please</div>'
        "<article><h1>Watering ferns in winter</h1><p>Ferns need less water when days are short &amp; cool.</p>"
        '<p><a href="/a">one two three four five</a></p><p>Too short.</p></article></body></html>'
    )
    df = spark.createDataFrame([(html,), ("<p>hi</p>",)], "html string")
    got = [r[0] for r in df.select(main_text_column(F.col("html"))).collect()]
    assert got == ["Watering ferns in winter\nFerns need less water when days are short & cool.\nToo short.", "hi"]
