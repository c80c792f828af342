"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from hopgraph.llm import alignment

TEXTS = [
    (1, "The quick brown fox, the lazy dog."), (2, "the the the"), (3, None), (4, ""), (5, " "), (6, "a  b \n c   d "), (7, "\n \n x"),
    (8, "marks ▁ like a space"), (9, "Straße, 中文, naïve 🙂 <|endoftext|> <s>"), (10, "word " * 300), (11, "x" * 700 + " y" + "z" * 90), (12, "  two"), (2, "the the the"),
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(own: alignment.Aligner, text: str | None) -> tuple[list, list, list] | None:
    """(ids, groups, links) of a whole text, token by token."""
    if not text:
        return None
    ids = own.bytewise.encode(" " + text, add_special_tokens=False).ids, own.pieces.encode(text)
    tokens = [[v.tokens[i] for i in found] for v, found in zip((own.a, own.b), ids)]
    if any(b"".join(t) != (" " + text).encode() for t in tokens):
        return None
    groups, links, open_ids, at, ends = [], [], ([], []), [0, 0], [0, 0]
    while at[0] < len(ids[0]) or at[1] < len(ids[1]):
        for side in (0, 1):
            if ends[side] <= min(ends) and not open_ids[side] or ends[side] < ends[1 - side] or ends[0] == ends[1]:
                open_ids[side].append(ids[side][at[side]])
                ends[side] += len(tokens[side][at[side]])
                at[side] += 1
        links.append((open_ids[0][-1], open_ids[1][-1]))
        while ends[0] != ends[1]:
            side = ends.index(min(ends))
            open_ids[side].append(ids[side][at[side]])
            ends[side] += len(tokens[side][at[side]])
            at[side] += 1
            links.append((open_ids[0][-1], open_ids[1][-1]))
        groups.append("|".join(",".join(map(str, x)) for x in open_ids))
        open_ids = ([], [])
    return ids, groups, links


@pytest.mark.parametrize("range_chars", [1 << 16, 64])
def test_counts_and_groups_equal_a_plain_walk(spark, paths, range_chars):
    own = alignment.Aligner(*paths)
    walked = [(doc_id, walk(own, text)) for doc_id, text in TEXTS]
    counts = Counter(link for _, w in walked if w for link in w[2])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = []
    for doc_id, w in walked:
        if w is None:
            want.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        ids, groups, links = w
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        want.append((doc_id, *map(len, ids), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest))
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], "doc_id long, text string, block string, part int").repartition(3)
    assert sorted(map(tuple, alignment.align_documents(rows, *paths, range_chars=range_chars).collect())) == sorted(want)


def test_ranges_join_in_any_order(paths):
    own = alignment.Aligner(*paths)
    text = " " + "some words, and oneverylongword\n with  odd spaces " * 3
    parts = [own.fragment(text[i : i + 7]) for i in range(0, len(text), 7)]
    left = parts[0]
    for part in parts[1:]:
        left = own.join([left, part])
    right = parts[-1]
    for part in parts[-2::-1]:
        right = own.join([part, right])
    whole = own.whole(own.fragment(text))
    for joined in (left, right, own.join(parts)):
        found = own.whole(joined)
        assert found.text == whole.text and found.pairs.tolist() == whole.pairs.tolist() and found.counts.tolist() == whole.counts.tolist()


def test_no_documents(spark, paths):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_a_file_holds_few_blocks(spark, paths, tmp_path, monkeypatch):
    """Readers take all rows of a small file into memory at once, and each row is a block of texts."""
    rows = spark.createDataFrame([(i, f"text number {i}") for i in range(30)], "doc_id long, text string").coalesce(1)
    want = sorted(map(tuple, alignment.align_documents(rows, *paths).collect()))
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 20)
    monkeypatch.setattr(alignment, "scratch_path", lambda *_: str(tmp_path / "blocks"))
    assert sorted(map(tuple, alignment.align_documents(rows, *paths).collect())) == want
    files = spark.read.parquet(str(tmp_path / "blocks/short")).groupBy("_metadata.file_path").count().collect()
    assert len(files) > 1 and all(f["count"] <= alignment.BLOCKS_TOGETHER for f in files)
