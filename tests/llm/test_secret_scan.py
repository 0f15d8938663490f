"""The secret scan on made-up credentials, plain and wrapped in encodings."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import zlib
from base64 import b64encode, urlsafe_b64encode
from urllib.parse import quote

import pytest

from contrail.llm.secret_scan import document_secrets, secret_spans

# Made up for the tests.
SECRET = "password=hunter2-hunter2"


def encoded(data):
    return b64encode(data).decode()


@pytest.mark.parametrize("wrap", [
    lambda s: quote(s), lambda s: quote(quote(s)), lambda s: encoded(s.encode()), lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: encoded(encoded(s.encode()).encode()), lambda s: encoded(gzip.compress(s.encode())),
    lambda s: urlsafe_b64encode(zlib.compress(quote(encoded(s.encode())).encode())).decode()])
def test_layers_are_unwrapped(wrap):
    text = f"Ünïcode bêfore {wrap(SECRET)} and after"
    found = [s for s in secret_spans(text) if s["kind"] == "assign"]
    assert found and all(s["layer"] > 0 for s in found)
    start, end = text.index(" and after") - len(wrap(SECRET)), text.index(" and after")
    assert all(start <= s["start"] < s["end"] <= end for s in found)


def test_spans_of_base64_text_are_narrow():
    text = encoded(("x" * 90 + " " + SECRET + " " + "y" * 90).encode())
    span, = secret_spans(text)
    assert span["end"] - span["start"] <= len(SECRET) * 4 / 3 + 4


@pytest.mark.parametrize("wrap", [lambda s: encoded(s.encode()), lambda s: encoded(gzip.compress(s.encode(), mtime=0)),
                                  lambda s: encoded(encoded(s.encode()).encode())])
def test_a_repeated_layer_is_reported_at_each_place(wrap):
    text = f"first {wrap(SECRET)} second {wrap(SECRET)} third {wrap('copy: ' + wrap(SECRET))}"
    found = [s["start"] for s in secret_spans(text) if s["kind"] == "assign"]
    assert len(found) == 3 and found[0] < text.index("second") < found[1] < text.index("third") < found[2]


@pytest.mark.parametrize("width", [50, 64, 76])
@pytest.mark.parametrize("pack", [str.encode, lambda s: gzip.compress(s.encode())])
def test_wrapped_base64_is_read_as_one(width, pack):
    # Made-up filler around the secret, which a line break cuts.
    blob = encoded(pack(" ".join(str(i * i) for i in range(30)) + f" {SECRET} end"))
    lines = "\n".join(blob[i:i + width] for i in range(0, len(blob), width))
    text = f"before:\n{lines}\n\nafter"
    spans = [s for s in secret_spans(text) if s["kind"] == "assign"]
    assert max(s["end"] - s["start"] for s in spans) >= len(SECRET) * 4 // 3
    assert all(8 <= s["start"] < s["end"] <= 8 + len(lines) for s in spans)


@pytest.mark.parametrize("before", ["example/d/", "key_", "a-b-c/", "data/x1_"])
@pytest.mark.parametrize("pack", [str.encode, lambda s: gzip.compress(s.encode())])
def test_base64_after_a_path_is_read(before, pack):
    text = f"see {before}{encoded(pack(SECRET))}"
    spans = [s for s in secret_spans(text) if s["kind"] == "assign"]
    assert spans and all(s["start"] >= 4 + len(before) for s in spans)


@pytest.mark.parametrize("before", [3_970_000, 3_990_000, 3_999_990])
def test_base64_across_windows_of_a_compressed_layer(before):
    # Made-up filler; the secret stands at the end of a long blob that begins before a window's edge.
    numbers = random.Random(before)
    blob = encoded((" ".join(str(numbers.random()) for _ in range(1500)) + f" {SECRET}").encode())
    packed = gzip.compress(("some words " * 400_000)[:before].encode() + b" " + blob.encode() + b" end " + b"more words " * 1000)
    assert any(s["kind"] == "assign" for s in secret_spans(f"see {encoded(packed)} there"))


def test_cycles_and_damage_end():
    for text in ("%25" * 50, "%2525252525", encoded(b"\x1f\x8b" + bytes(40)), "A" * 5001, "%" * 99, "\\u", "\\ud800\\ud800",
                 encoded(gzip.compress(SECRET.encode())[:-9]), encoded(gzip.compress(b"a" * 10_000_000))):
        secret_spans(text)


def test_every_kind_against_the_patterns(spark, tmp_folder):
    # Random texts from pieces that nearly match; the plain version applies each pattern as stated.
    rng = random.Random(4)
    pieces = ["password", "Secret", "TOKEN", "api_key", "apikey", "=", ":", " ", '"', "'", "abc", "AKIA", "A1B2C3D4" * 2, "0123456789abcdef", "é", "-", "ſecret"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 30))) for _ in range(400)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = [("assign", assign, lambda m: len(m[2]) >= 6), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
             ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    for r in document_secrets(spark, tmp_folder).collect():
        found = [(m.start(), k, m.end(), name) for k, (name, pattern, good) in enumerate(kinds)
                 for m in pattern.finditer(texts[r.doc_id] or "") if good(m)]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(f[1] == k for f in found) for k in range(3)]
        spans = [f"{name}:{a}:{b}" for a, _, b, name in sorted(found)]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(",")) | {""}
