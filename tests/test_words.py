"""Word counts: the two tokenizers, Unicode whitespace, top words and the frequent-word sketch."""

from __future__ import annotations

from collections import Counter

from contrail.operators import words
from contrail.operators.sketches import frequent_words

PUNCT = set('",;.?!():')
WS = [chr(c) for c in list(range(9, 14)) + [0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
      + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]]


def clean_first(q):
    q = "".join(ch for ch in q.lower() if ch not in PUNCT)
    return [w for w in q.split() if w]


def split_first(q):
    return ["".join(ch for ch in t.lower() if ch not in PUNCT) for t in q.split() if t]


def counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_two_variants(spark):
    # made-up quotes for the test
    quotes = spark.createDataFrame([("Ann", "Hello, world! (Hello) ... it's well-known"),
                                    ("Bob", 'a.b  A:B "world"?'), ("Cy", None)], "author string, quote string")
    clean = counts(words.word_count_clean_first(quotes))
    split = counts(words.word_count_split_first(quotes))
    assert clean == {"hello": 2, "world": 2, "ab": 2, "it's": 1, "well-known": 1}
    assert split == {**clean, "": 1}


def test_unicode_whitespace_and_case(spark):
    text = "Über" + "".join(w + "x" + str(i) for i, w in enumerate(WS)) + " ÉCOLE école Straße"
    quotes = spark.createDataFrame([("z", text), ("z", "  \t leading and trailing 　")], "author string, quote string")
    expected = Counter(w for q in [text, "  \t leading and trailing 　"] for w in clean_first(q))
    assert counts(words.word_count_clean_first(quotes)) == dict(expected)
    expected_split = Counter(w for q in [text, "  \t leading and trailing 　"] for w in split_first(q))
    assert counts(words.word_count_split_first(quotes)) == dict(expected_split)


def test_top_words_ties(spark):
    quotes = spark.createDataFrame([("a", "b a c b a d c")], "author string, quote string")
    top = words.top_words(words.word_count_clean_first(quotes), k=3).orderBy("rank").collect()
    assert [(r.rank, r.word, r["count"]) for r in top] == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_frequent_words_bounds(spark):
    # Skewed made-up tokens: a few heavy words and a long tail, spread over partitions.
    tokens = ([f"w{i % 7}" for i in range(7000)] + [f"tail{i}" for i in range(20000)]
              + ["edge"] * 140 + ["below"] * 100)
    df = spark.createDataFrame([(t,) for t in tokens], "word string").repartition(6)
    exact = Counter(tokens)
    total = len(tokens)
    got = {r.word: r.count_estimate for r in frequent_words(df, support=0.005).collect()}
    for w, c in exact.items():
        if c >= 0.005 * total:
            assert w in got
        if c < 0.004 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(exact[w] - est) <= 0.0005 * total


def test_tokenizers_match_python_on_generated_text(spark):
    """Generated quotes (made up for the test) tokenized by Spark and by plain Python agree."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    letters = "aBcDeÉéÀàßøÖΣσςΑβЖжÇç'-0123456789"
    alphabet = st.sampled_from(list(letters) + list(PUNCT) + WS)
    texts = st.lists(st.text(alphabet=alphabet, max_size=40), min_size=1, max_size=60)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, quote string")
        for count, plain in ((words.word_count_clean_first, clean_first), (words.word_count_split_first, split_first)):
            got = {r.word: r["count"] for r in count(df).collect()}
            assert got == Counter(w for text in batch for w in plain(text))

    check()
