"""Small made-up texts against plain Python versions of what each operator computes."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from hopgraph.llm import byte_bpe, fingerprints, language, packing, personal_data, repeats, shingle_join

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor Über größe naïve 東京 λόγος".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Unrelated, equal, near and chained texts, shared passages, and odd ones."""
    rng = random.Random(5)
    out: dict[int, str | None] = dict(enumerate([None, "", " \n\t ", "word", "Word", "a b c d", prose(rng, 9000)]))
    passage = prose(rng, 90)
    for i in range(10, 40):
        out[i] = prose(rng, rng.randint(20, 120)) + (f"\n{passage}\n" + prose(rng, 50) if i % 4 == 0 else "")
    words = prose(rng, 120).split(" ")
    for i in range(40, 60):  # each is close to the one before, but not to the first
        words[rng.randrange(120)] = f"new{i}"
        out[i] = " ".join(words)
    out[60] = out[61] = out[41]
    out[70] = "ab" * 1500
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n int").repartition(3)


def test_linked_documents_match_every_pair_compared(spark, documents, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    root[b], changed = root[a], True
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in shingle_join.link_documents(documents).collect()}
    assert got == {i: (root[i], len(sets[i])) for i in sets}
    assert len(set(root.values())) < len(sets) - 10
    assert shingle_join.link_documents(documents.limit(0)).count() == 0


def test_large_neighbourhoods_are_compared_across_blocks(documents, monkeypatch):
    whole = sorted(shingle_join.link_documents(documents).collect())
    monkeypatch.setattr(shingle_join, "BLOCK", 4)
    assert sorted(shingle_join.link_documents(documents).collect()) == whole


@pytest.mark.parametrize("length", [400, 250, 90])
def test_repeated_passages_match_all_windows(documents, texts, length):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[a : a + length] for t in raw.values() for a in range(len(t) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(documents, length=length).collect()}
    assert set(got) == set(raw)
    for i, t in raw.items():
        gone = bytearray(len(t))
        for a in range(len(t) - length + 1):
            if seen[t[a : a + length]] > 1:
                gone[a : a + length] = b"\1" * length
        kept = bytes(x for x, g in zip(t, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        assert r.text == kept.decode("utf-8", "ignore")
    assert sum(r.n_removed > 0 for r in got.values()) > 8
    assert repeats.remove_repeats(documents.limit(0), length=length).count() == 0


@pytest.mark.parametrize("length", [400, 250, 90, 72, 1000])
def test_difference_cover_has_every_difference(length):
    period = repeats.cover_period(length)
    cover = repeats.difference_cover(period)
    assert {int(x - y) % period for x in cover for y in cover} == set(range(period))


def test_byte_bpe_equals_merging_by_rank():
    own = byte_bpe.encoder(RANKS)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    rng = random.Random(3)
    odd = ["a" * 700, " " * 300, "=" * 99 + "x", "\x1c \x1f", "½²٣ x", "<|endoftext|>", "é" * 50]
    for text in odd + ["".join(rng.choice("aethnd  \n\t'sl10²٣é中😀_-.\x1c AB") for _ in range(rng.randint(0, 60))) for _ in range(2000)]:
        ids = np.frombuffer(own.encode(text), "<u4")
        assert ids.tolist() == known.encode_ordinary(text)
        stream = byte_bpe.StreamingDecoder(own.token_bytes)
        assert "".join(stream.feed(ids[i : i + 1]) for i in range(len(ids))) + stream.feed(ids[:0], last=True) == text


def test_byte_bpe_columns(spark, documents, texts):
    own, text = byte_bpe.encoder(RANKS), F.col("text")
    ids = byte_bpe.encode_column(text, RANKS)
    both = byte_bpe.round_trip_column(text, RANKS)
    for r in documents.select("doc_id", ids.alias("ids"), byte_bpe.decode_column(ids, RANKS).alias("decoded"), both.alias("both")).collect():
        assert (bytes(r.ids), r.decoded) == (bytes(r.both.ids), r.both.decoded) == (own.encode(texts[r.doc_id] or ""), texts[r.doc_id] or "")
    assert documents.limit(0).select(both).count() == 0


def test_packing_places_each_token_once(spark, documents, texts):
    rows = packing.pack_documents(documents, RANKS, length=64).collect()
    own, by_sequence, by_document = byte_bpe.encoder(RANKS), {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    for i, t in texts.items():
        assert b"".join(ids for _, ids in sorted(by_document[i])) == own.encode(t or "") + bytes(4)
    for pieces in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [0, *ends[:-1]] == [at for at, _ in sorted(pieces)]
        assert ends[-1] == 64 or ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(documents.limit(0), RANKS).count() == 0


def test_packing_ids_are_the_tokenizers():
    rng, own = random.Random(8), packing.encoder(RANKS)
    texts = ["", " ", "  a", "a  b \n c   d ", "a\n b", "<|endoftext|> it's IT'S", "\u3000a b\u2003 c", "é" * 3000, prose(rng, 3000), "x" * 90 + " " + "1" * 70]
    texts += ["".join(rng.choices(" \n\t\u00a0\x1cab1_.,'sÄ東🙂", k=60)) for _ in range(3000)]
    for text, raw in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(raw, "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packing_takes_long_runs_of_blanks(spark):
    odd = "<|endoftext|> it's  odd"
    rows = packing.pack_documents(spark.createDataFrame([(1, " " * 2_000_000), (2, odd)], "doc_id long, text string"), RANKS, length=1 << 16).collect()
    ids = {d: b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == d) for d in (1, 2)}
    blank = byte_bpe.read_ranks(RANKS)[b" "]
    assert ids[1] == np.array([blank] * 2_000_000 + [0], "<u4").tobytes()
    assert ids[2] == byte_bpe.encoder(RANKS).encode(odd) + bytes(4)


def test_fingerprints_find_all_neighbours(spark):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in list(values)[:20] for k in (1, 2, 3, 4)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    df = spark.createDataFrame(signed, "fingerprint long")
    got = {(r[0], r[1]): r[2] for r in fingerprints.within_radius(df, df).collect()}
    assert got == {(a, b): d for (a,) in signed for (b,) in signed if (d := ((a ^ b) & (1 << 64) - 1).bit_count()) <= 3}


def test_fingerprints_follow_the_text():
    rng = random.Random(1)
    a, b = prose(rng, 400).encode(), bytes(rng.randrange(97, 123) for _ in range(150_000))
    near, far = a[: len(a) * 9 // 10] + b[:200], b
    same, x, y, z, empty = (int(v) for v in fingerprints.simhash_texts([a, a, near, far, b""]))
    assert same == x and empty == 0
    assert (x ^ y).bit_count() < 16 < (x ^ z).bit_count()


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    syllables = {"aa": "ka lo mi tu ra".split(), "bb": "sch ein ung er ver".split()}
    word = lambda lang: "".join(rng.choice(syllables[lang]) for _ in range(3))
    rows = [(i, " ".join(word(lang) for _ in range(40)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    profiles = language.learn_profiles(spark.createDataFrame([*rows, (900, "x", None), (901, None, "aa")], "doc_id long, text string, lang string"))
    asked = [(i, " ".join(word(lang) for _ in range(12)), lang) for i, lang in enumerate(["aa", "bb"] * 10)] + [(50, None, "und"), (51, "", "und"), (52, "12 !?", "und")]
    got = language.identify(spark.createDataFrame(asked, "doc_id long, text string, score string"), profiles).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: lang for i, _, lang in asked}
    assert all(0 <= r.score <= 1 for r in got)


# The addresses and numbers below are made up for the tests.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_texts_in_no_learned_language_are_dropped(spark):
    rows = [(1, "der Hund und die Katze", "de"), (2, "the dog and the cat", "en"), (3, "我们今天去公园散步", None), (4, "that cat", None), (5, "12 !", None), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    keep = lambda some: {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, some, "").collect()}
    assert keep(docs) == {1, 2, 4}
    assert keep(docs.limit(0)) == set()
    with pytest.raises(ValueError, match="no language can be learned"):
        keep(docs.where("lang is null"))


def test_plain_personal_data_follows_the_patterns():
    rng = random.Random(4)
    for _ in range(20000):
        text = "".join(rng.choice("ab@.- é1+2()") for _ in range(rng.randint(0, 30)))
        found = personal_data.find_plain(text)
        assert found["email"] == [m.span() for m in re.finditer(PLAIN["email"], text)]
        assert found["ip"] == [m.span() for m in re.finditer(PLAIN["ip"], text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert found["phone"] == [m.span() for m in re.finditer(PLAIN["phone"], text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("mail jane.doe [at] example [dot] com now", "email", "jane.doe [at] example [dot] com"),
        ("write to joe at example dot org please", "email", "joe at example dot org"),
        ("jаne@exаmple.com", "email", "jаne@exаmple.com"),
        ("call plus one five five five one two three four five six seven end", "phone", "plus one five five five one two three four five six seven"),
        ("＋１ ５５５ １２３ ４５６７", "phone", "＋１ ５５５ １２３ ４５６７"),
        ("card 4111-1111-1111-1111.", "card", "4111-1111-1111-1111"),
    ],
)
def test_disguised_personal_data_is_found_in_place(text, kind, span):
    start = text.index(span)
    assert personal_data.find_all(text)[1][kind] == [(start, start + len(span))]


def test_masking_leaves_clean_texts_alone(spark):
    rows = [(1, "see a@b.org, 10.0.0.1"), (2, "we met at noon, dot one two"), (3, None), (4, "")]
    got = personal_data.mask_personal_data(spark.createDataFrame(rows, "id int, text string")).collect()
    assert {r.id: r.text for r in got} == {1: "see [email], [ip]", 2: rows[1][1], 3: None, 4: ""}
