"""Tests for text containing invalid UTF-8, which occurs in web crawl data."""

from kerbline.llm.html_text import extract_main_text
from kerbline.llm.pii import mask_pii
from tests.compare import values


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    df = spark.range(1).selectExpr(
        "concat('a', string(X'FF'), ' ann@mail.example.com b') AS text", "text AS html"
    )
    assert values(extract_main_text(df), "text") == [
        ("a\N{REPLACEMENT CHARACTER} ann@mail.example.com b",)
    ]
    assert values(mask_pii(df), "text") == [("a\N{REPLACEMENT CHARACTER} [EMAIL] b",)]
