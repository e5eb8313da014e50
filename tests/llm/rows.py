"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

ODD_TEXTS = [None, "", " ", "\n", "\n\n \t", "one", "Same line\nother", "same LINE \nother", " same line\t\n\nÉtÉ ÉTÉ",
             "a" * 5000, "word " * 3000, "naïve café 東京 🙂 é x y", "it's  we'll\r\n\x0b\x0c end \x1c.",
             "<|endoftext|> text", "1234567 89", "one"]


def odd_documents(spark, texts=ODD_TEXTS, more=()):
    """Documents with odd texts, a repeated row, a null id and extra columns named like results."""
    rows = [(i, t, "en", "a", len(t or ""), "x", 7) for i, t in enumerate([*texts, *more])]
    rows += [rows[0], rows[6], (None, "no id here\nsame line", None, None, None, None, None)]
    schema = ("doc_id long, text string, lang string, source string, n_chars long, "
              "kept string, n_lines int")
    return spark.createDataFrame(rows, schema).repartition(5)
