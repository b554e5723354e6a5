"""Text functions against plain-Python versions on random strings.

The strings are random mixes of characters chosen to hit the rules' edges:
markup, every kind of white space, digits, hyphens, accents and emoji.
"""

import random
import re

from tidings.functions.text import clean_text, clean_text_alnum, flatten_newlines, raw_words, split_on_spaces

PIECES = ["RT", "RT ", " ", "  ", "\t", "\n", "\n\n", "\x0b", "\x0c", "\r", "\xa0", "\x1c", "@", "@a", "#", "#tag",
          "http://x.co/a", "https://y", "HTTP://Z", "www.e.com", "awww.", "word", "Word", "WORD", "x", "12", "-",
          "don't", "café", "🎉", "投票", ",", "!!!", "a@b", "k=v"]

JAVA_WS = "[ \t\n\x0b\f\r]"


def java_split(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_clean(s: str, keep: str) -> str:
    s = re.sub(f"^RT{JAVA_WS}+", "", s)
    s = s.replace("#", "")
    s = re.sub(f"@[^ \t\n\x0b\f\r]+", "", s)
    s = re.sub(f"https?://[^ \t\n\x0b\f\r]+", "", s)
    s = re.sub(f"www\\.[^ \t\n\x0b\f\r]+", "", s)
    s = re.sub(f"[^{keep}]+", " ", s)
    return s.lower()


def py_flatten(s: str) -> str:
    return s.replace("\n\n", " ").replace("\n", " ").strip()


def test_text_functions_match_python(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t",
        clean_text("t").alias("c"),
        clean_text_alnum("t").alias("a"),
        split_on_spaces("t").alias("s"),
        raw_words("t").alias("w"),
        flatten_newlines("t").alias("f"),
    ).collect()
    for r in rows:
        assert r.c == py_clean(r.t, "a-zA-Z"), repr(r.t)
        assert r.a == py_clean(r.t, "a-zA-Z0-9-"), repr(r.t)
        assert r.s == java_split(r.t), repr(r.t)
        assert r.w == re.findall("[^ \t\n\r\f]+", r.t), repr(r.t)
        assert r.f == py_flatten(r.t), repr(r.t)
