"""Token counts that follow edits without re-encoding whole texts.

A text is cut into leaves at places where the tokenizer's splitting pattern always starts anew:
before a blank or line break that follows a visible character. So the leaves' token counts add up
to the text's, and a segment tree over them keeps the sums. An edit re-encodes the leaves it
touches, and the neighbour too where it touches a leaf's border; then only the sums above them
change. The trees are columns of the result, so they can be stored and serve the next edits.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.shared import read, stored

# How byte-level vocabularies split text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 512
BORDER = re.compile(r"(?<=\S)[ \n]")
# Personal data that is masked before training: e-mail and IPv4 addresses.
MASKS = ((re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), "<email>"),
         (re.compile(r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.])"), "<ip>"))
TREE = "struct<chars:array<int>,tokens:array<int>>"
COUNTS = f"tokens long, edits int, tokens_after long, encoded long, tree {TREE}"

Edit = tuple[int, int, str]


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """The text in pieces of ``size`` characters or more, each up to the next border."""
    found, at = [], 0
    while at < len(text):
        border = BORDER.search(text, at + size)
        end = border.start() if border else len(text)
        found.append(text[at:end])
        at = end
    return found


def sums(values: list[int]) -> list[int]:
    """A segment tree: node i has the children 2i and 2i + 1, leaves fill the second half."""
    width = 1 << max(0, len(values) - 1).bit_length()
    nodes = [0] * width + values + [0] * (width - len(values))
    for i in range(width - 1, 0, -1):
        nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
    return nodes


@dataclass
class TokenTree:
    """Characters and tokens of a text's leaves, each as a segment tree."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        parts = leaves(text)
        return cls(sums([len(p) for p in parts]), sums([count(p) for p in parts]))

    @property
    def total(self) -> int:
        return self.tokens[1]

    def leaf(self, offset: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset - start >= self.chars[node] and start + self.chars[node] < self.chars[1]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, node: int, chars: int, tokens: int) -> None:
        more = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def edit(self, text: str, edits: list[Edit], count: Callable[[str], int]) -> tuple[str, int]:
        """Apply edits to the text and its counts; returns the new text and the characters encoded.

        Edits replace ``text[start:stop]``, in the old text's positions; they don't overlap. A
        leaf may grow or become empty; ``of`` makes an even tree again.
        """
        regions: list[list] = []
        for edit in sorted(edits, key=lambda e: e[:2]):
            first, start = self.leaf(max(0, edit[0] - 1))
            last, end = self.leaf(min(edit[1], max(0, len(text) - 1)))
            end += self.chars[last]
            if regions and first <= regions[-1][1]:
                regions[-1][1:4:2] = max(last, regions[-1][1]), max(end, regions[-1][3])
                regions[-1][4].append(edit)
            else:
                regions.append([first, last, start, end, [edit]])
        parts, at, encoded = [], 0, 0
        for first, last, start, end, own in regions:
            parts.append(text[at:start])
            at, pieces = start, []
            for a, b, new in own:
                pieces += [text[at:a], new]
                at = b
            region = "".join([*pieces, text[at:end]])
            parts.append(region)
            at = end
            for node in range(first + 1, last + 1):
                self.put(node, 0, 0)
            self.put(first, len(region), count(region))
            encoded += len(region)
        return "".join([*parts, text[at:]]), encoded


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of the byte vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def masking_edits(text: str) -> list[Edit]:
    """Edits that put placeholders in the place of e-mail and IPv4 addresses.

    Where addresses overlap, one placeholder takes the place of all, that of the first.
    """
    found = sorted((m.start(), -m.end(), i) for i, (pattern, _) in enumerate(MASKS) for m in pattern.finditer(text))
    edits: list[Edit] = []
    for start, end, i in found:
        if edits and start < edits[-1][1]:
            edits[-1] = edits[-1][0], max(edits[-1][1], -end), edits[-1][2]
        else:
            edits.append((start, -end, MASKS[i][1]))
    return edits


def counts_with(ranks: dict[bytes, int], edits: Callable[[str], list[Edit]]):
    """A column function: a text and its tree, null if there is none yet, to ``COUNTS``."""

    @F.pandas_udf(COUNTS)
    def counts(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        count = counter(ranks)
        for texts, trees in batches:
            rows = []
            for text, chars, tokens in zip(texts, trees["chars"], trees["tokens"]):
                text = text or ""
                known = chars is not None and chars[1] == len(text)
                tree = TokenTree(list(map(int, chars)), list(map(int, tokens))) if known else TokenTree.of(text, count)
                before, own = tree.total, edits(text)
                _, encoded = tree.edit(text, own, count)
                rows.append((before, len(own), tree.total, encoded, {"chars": tree.chars, "tokens": tree.tokens}))
            yield pd.DataFrame(rows, columns=["tokens", "edits", "tokens_after", "encoded", "tree"])

    return counts


def counted(docs: DataFrame, edits: Callable[[str], list[Edit]] = masking_edits, folder: str | None = None,
            tree: str | None = None) -> DataFrame:
    """``(doc_id, tokens, edits, tokens_after, chars_encoded, tree)`` per row of ``docs``.

    ``edits`` gives a text's edits. The counts are those of encoding the whole text before and after
    them; only ``chars_encoded`` characters are encoded for the second. The result's ``tree`` belongs to the
    edited text. Where ``docs`` has such trees from an earlier call in the column ``tree``, nothing else is
    encoded at all; a tree of another length than its text is made anew. Null and empty texts have no
    tokens; null ids and repeated rows are kept.
    """
    known = F.col(tree) if tree else F.lit(None).cast(TREE)
    rows = docs.select("doc_id", counts_with(vocabulary(folder), edits)("text", known).alias("new"))
    return rows.select("doc_id", "new.tokens", "new.edits", "new.tokens_after", F.col("new.encoded").alias("chars_encoded"), "new.tree")


def token_counts_with_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and how many remain once personal data is masked.

    The trees are stored with the counts, in the session's shared folder.
    """
    return stored(counted(read(spark, data_dir, "documents")), "token-trees").drop("tree")
