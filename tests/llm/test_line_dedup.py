"""Boilerplate lines against a plain count of each line's sources."""

from __future__ import annotations

from collections import defaultdict

from contrail.llm.line_dedup import spread_lines, without_boilerplate

FRAME = "Subscribe to our newsletter today"


def pages():
    """Made-up pages of twelve sites with a shared frame line, short ones among them that are mostly
    frame, and one text that seven sites copied."""
    rows = []
    for i in range(60):
        own = [f"This is sentence {j} of page number {i}" for j in range(5)]
        near = f"Only {i % 8 % 5} of the sites have this line"
        rows.append((i, "\n".join([own[0], f"  {FRAME} ", *own[1:], near]), f"site{i % 12}"))
    copied = "\n".join(f"A sentence that was copied whole, part {j}" for j in range(6))
    rows += [(200 + i, f"{FRAME}\nNews {i}: {'abcdefgh'[i] * 9}", f"site{i}") for i in range(8)]
    return rows + [(100 + i, copied, f"site{i}") for i in range(7)]


def plain(rows, min_sites=5):
    sites, texts = defaultdict(set), defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if len(line) >= 20 and site is not None:
                sites[line.strip(" ")].add(site)
                texts[line.strip(" ")].add(text)
    spread = {line for line, found in sites.items() if min(len(found), len(texts[line])) >= min_sites}
    out = []
    for i, text, _ in rows:
        kept = text and "\n".join(x for x in text.split("\n") if len(x) < 20 or x.strip(" ") not in spread)
        out.append((i, kept if text else text))
    return out


def test_frames_go_and_copies_stay(spark):
    rows = pages()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sorted((r.doc.doc_id, r.doc.text) for r in without_boilerplate(docs).collect())
    assert got == sorted(plain(rows))
    assert not any(FRAME in text for _, text in got)
    assert all("copied whole" in text for i, text in got if 100 <= i < 200)


def test_sites_are_counted_exactly_near_the_threshold(spark):
    rows = [(key, f"s{site}") for key in range(2, 40) for site in range(key)] * 2
    lines = spark.createDataFrame(rows, "key long, site string")
    assert sorted(r.key for r in spread_lines(lines, 20).collect()) == list(range(20, 40))


def test_odd_rows(spark, odd_rows, odd_docs, no_docs):
    rows = without_boilerplate(odd_docs).select("doc.*").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in rows) == sorted((str(i), str(t)) for i, t, _ in odd_rows)
    assert without_boilerplate(no_docs).count() == 0
