"""Aligns the tokens of two tokenizers over whole texts.

Between two words both tokenizers always end a token: neither joins a word to the
space after it. So a range of a text falls into three parts: an open beginning,
whose word may have started in the range before; groups of tokens that are closed,
whatever stands around the range; and an open end. Two neighbouring ranges join into one
of the same kind, by closing what lies between them, and it does not matter
which neighbours join first. Long texts are cut into ranges that Spark deals out, and joined
again in a tree. Within a range, each distinct word is tokenized and aligned once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopgraph.llm.text_arrays import BETWEEN_WORDS, words_of
from hopgraph.sources.workspace import scratch_path

#: Characters in a range of a long text. Shorter texts are one range.
RANGE_CHARS = 1 << 16
#: Characters of text that are aligned together, so that common words are tokenized once.
BLOCK_CHARS = 4 << 20
#: Neighbouring ranges that one task joins.
JOINED = 16
#: Words that a tokenizer gets at once.
BATCH_WORDS = 2048
#: Blocks that one file holds, and one task on average: readers and tasks take theirs into memory together.
BLOCKS_TOGETHER = 4

_aligners: dict[tuple[str, str], Aligner] = {}


class Groups(NamedTuple):
    """Closed groups of a stretch of text: how they are written, their numbers of tokens and groups, and
    its links as pairs of ids (the first in the upper half of the number) with counts."""

    text: bytes
    n_a: int
    n_b: int
    n_groups: int
    pairs: np.ndarray
    counts: np.ndarray
    same: bool  # the tokens spell the text


class Fragment(NamedTuple):
    """A range of a text. Without a border between words in it, ``closed`` is None and all of it is ``head``."""

    head: str
    closed: Groups | None
    tail: str


class Words(NamedTuple):
    """Alignment of distinct words; the links of word i are pairs[ends[i - 1]:ends[i]]."""

    texts: list[bytes]
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    pairs: np.ndarray
    ends: np.ndarray
    same: np.ndarray


def counted(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, sorted, and the sums of their counts."""
    distinct, place = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


class Vocabulary:
    """Bytes of each token, and which tokens begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.opens = np.array([t[:1] == b" " for t in tokens])
        digits = np.array([b"%d" % i for i in range(len(tokens))])
        self.places = digits.dtype.itemsize
        self.digits = digits.view(np.uint8).reshape(len(tokens), self.places)
        self.n_digits = np.char.str_len(digits)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if it is printable, otherwise the next one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers. ``a`` is byte-level; ``b`` marks spaces in its pieces and puts one before a text."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.bytewise = Tokenizer.from_file(byte_path)
        self.bytewise.encode_special_tokens = True  # in a document, they are text
        own, names = byte_characters(), self.bytewise.get_vocab()
        a = [b""] * (max(names.values()) + 1)
        for token, i in names.items():
            a[i] = bytes(map(own.__getitem__, token)) if all(c in own for c in token) else token.encode()
        self.pieces = p = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        if any("▁" in n.lstrip("▁") for n in names):
            raise ValueError(f"{piece_path} has pieces that go on after a space, so words can't be told apart")
        self.a = Vocabulary(a)
        self.b = Vocabulary([bytes([int(n[3:5], 16)]) if p.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])

    def encode_a(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int64) for e in self.bytewise.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]

    def encode_b(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.pieces.encode(texts, num_threads=1)]

    def tokens(self, words: list[str], plain: int, encode, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of tokens of each word. The first ``plain`` words hold no spaces, so they
        are encoded in running texts and told apart by the spaces between them."""
        out, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in range(0, plain, BATCH_WORDS):
            part = words[i : min(plain, i + BATCH_WORDS)]
            ids = encode([" ".join(part)])[0]
            first = np.flatnonzero(vocabulary.opens[ids])
            if len(first) == len(part) and first[0] == 0:
                out.append(ids)
                sizes.append(np.diff(np.append(first, len(ids))))
            else:  # the tokenizer changed some character into a space
                every = encode(part)
                out += every
                sizes.append(np.array([len(e) for e in every]))
        for i in range(plain, len(words), BATCH_WORDS):
            every = encode(words[i : i + BATCH_WORDS])
            out += every
            sizes.append(np.array([len(e) for e in every]))
        return np.concatenate(out), np.concatenate(sizes).astype(np.int64)

    def words(self, words: list[str], plain: int) -> Words:
        """Aligns each word by itself, with the space before it."""
        (a, n_a), (b, n_b) = self.tokens(words, plain, self.encode_a, self.a), self.tokens(words, plain, self.encode_b, self.b)
        raw = [b" " + w.encode() for w in words]
        same = self.spelled(raw, a, n_a, self.a) & self.spelled(raw, b, n_b, self.b)
        if not same.all():
            a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
            n_a, n_b = n_a * same, n_b * same
        sizes = np.array([len(r) for r in raw], np.int64) * same
        size = int(sizes.sum())
        a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        in_a, in_b = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
        in_a[a_ends], in_b[b_ends] = True, True
        # Each stretch between two neighbouring token ends is one link.
        ends = np.flatnonzero(in_a | in_b)
        a_before, b_before, both = np.cumsum(in_a), np.cumsum(in_b), np.cumsum(in_a & in_b)
        pairs = (a[a_before[ends - 1]] << 32) | b[b_before[ends - 1]]
        word_ends = np.cumsum(sizes)
        links = np.searchsorted(ends, word_ends, "right")
        groups = np.diff(both[word_ends], prepend=0)
        return Words(self.written(a, a_ends, n_a, b, b_ends, n_b, both), n_a, n_b, groups, pairs, links, same)

    def spelled(self, raw: list[bytes], ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        """Which words the bytes of their tokens spell."""
        tokens = list(map(vocabulary.tokens.__getitem__, ids.tolist()))
        if b"".join(tokens) == b"".join(raw) and (np.add.reduceat(np.append(vocabulary.sizes[ids], 0), np.cumsum(counts) - counts) == [len(r) for r in raw]).all() and (counts > 0).all():
            return np.ones(len(raw), bool)
        ends = np.cumsum(counts).tolist()
        return np.array([b"".join(tokens[start:end]) == r for start, end, r in zip([0, *ends[:-1]], ends, raw, strict=True)], bool)

    def written(self, a: np.ndarray, a_ends: np.ndarray, n_a: np.ndarray, b: np.ndarray, b_ends: np.ndarray, n_b: np.ndarray, both: np.ndarray) -> list[bytes]:
        """Each word's groups as text: ids of ``a``, a bar, ids of ``b``; commas between ids, semicolons between groups."""
        if not len(a):
            return [b""] * len(n_a)
        a_group, b_group = both[a_ends - 1], both[b_ends - 1]  # groups that ended before
        n = int(both[-1])
        a_count, b_count = np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n)
        a_at = np.arange(len(a)) + (np.cumsum(b_count) - b_count)[a_group]
        b_at = np.arange(len(b)) + np.cumsum(a_count)[b_group]
        width = max(self.a.places, self.b.places) + 1
        cells, sizes = np.zeros((len(a) + len(b), width), np.uint8), np.zeros(len(a) + len(b), np.int64)
        for ids, at, group, vocabulary, last in ((a, a_at, a_group, self.a, ord("|")), (b, b_at, b_group, self.b, ord(";"))):
            cells[at, : vocabulary.places] = vocabulary.digits[ids]
            sizes[at] = vocabulary.n_digits[ids]
            cells[at, sizes[at]] = np.where(np.diff(group, append=n) > 0, last, ord(","))
        flat = cells[np.arange(width) <= sizes[:, None]].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes + 1)])[np.cumsum(n_a + n_b)].tolist()
        return [flat[start : max(start, end - 1)] for start, end in zip([0, *ends[:-1]], ends, strict=True)]

    def align(self, text: str) -> Groups:
        """Groups of a stretch that begins with the space before a word and ends with a word."""
        index = WordIndex()
        at = index.places(text[1:])
        found, at = index.align(self, at)
        n_links = np.diff(found.ends, prepend=0)
        uses = np.bincount(at, minlength=len(found.texts))
        pairs, counts = counted(found.pairs, np.repeat(uses, n_links))
        total = lambda values: int(values[at].sum())
        written = b";".join(map(found.texts.__getitem__, at.tolist()))
        return Groups(written, total(found.n_a), total(found.n_b), total(found.n_groups), pairs, counts, bool(found.same[at].all()))

    def fragment(self, text: str) -> Fragment:
        """``text`` is a range of a text that has a space put before it."""
        first = BETWEEN_WORDS.search(text)
        if first is None:
            return Fragment(text, None, "")
        start, last = first.start(), text.rfind(" ")
        while not BETWEEN_WORDS.match(text, last):
            last = text.rfind(" ", 0, last)
        closed = self.align(text[start:last]) if last > start else Groups(b"", 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64), True)
        return Fragment(text[:start], closed, text[last:])

    def join(self, fragments: list[Fragment]) -> Fragment:
        """Joins neighbouring ranges, in order."""
        head, closed, rest = None, [], ""
        for f in fragments:
            rest += f.head
            if f.closed is not None:
                if head is None:
                    head = rest
                elif rest:
                    closed.append(self.align(rest))
                closed.append(f.closed)
                rest = f.tail
        return Fragment(rest, None, "") if head is None else Fragment(head, add_groups(closed), rest)

    def whole(self, fragment: Fragment) -> Groups:
        """Groups of a whole text."""
        if fragment.closed is None:
            return self.align(fragment.head)
        return add_groups([self.align(fragment.head), fragment.closed, *([self.align(fragment.tail)] if fragment.tail else [])])


def add_groups(parts: list[Groups]) -> Groups:
    pairs, counts = counted(np.concatenate([p.pairs for p in parts]), np.concatenate([p.counts for p in parts]))
    add = lambda field: sum(getattr(p, field) for p in parts)
    return Groups(b";".join([p.text for p in parts if p.text]), add("n_a"), add("n_b"), add("n_groups"), pairs, counts, all(p.same for p in parts))


class WordIndex(dict):
    """Numbers distinct words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def places(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words_of(text)), np.int32)

    def align(self, aligner: Aligner, places: np.ndarray) -> tuple[Words, np.ndarray]:
        """Aligns all words. Those with white space or marks of it come last, so their places change."""
        words = list(self)
        odd = np.array([w.split() != [w] or "▁" in w for w in words], bool)
        order = np.argsort(odd, kind="stable")
        new = np.empty(len(words), np.int32)
        new[order] = np.arange(len(words))
        return aligner.words([words[i] for i in order.tolist()], len(words) - int(odd.sum())), new[places]


def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of two vocabularies, built once in each Python process."""
    if (byte_path, piece_path) not in _aligners:
        _aligners[byte_path, piece_path] = Aligner(byte_path, piece_path)
    return _aligners[byte_path, piece_path]


_DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]
#: A block of texts. A text is a list of words (``sizes``, ``words``), and a word a list of links (``link_sizes``, ``links``: places in ``pairs``, ``weights``: how often).
_BLOCK = pa.schema([
    ("block", pa.int64()), ("documents", pa.list_(pa.struct(_DOCUMENT))), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ("sizes", pa.binary()), ("words", pa.binary()), ("link_sizes", pa.binary()), ("links", pa.binary()), ("weights", pa.binary()),
])
_BLOCK_TYPES = (
    "block long, documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>, "
    "pairs array<long>, counts array<long>, sizes binary, words binary, link_sizes binary, links binary, weights binary"
)


def block_of(number: int, ids: list[int], texts: list[str], own: Aligner) -> pa.RecordBatch:
    """Aligns whole texts."""
    index = WordIndex()
    places = [index.places(t) if t else np.zeros(0, np.int32) for t in texts]
    sizes = np.array([len(p) for p in places], np.int32)
    found, every = index.align(own, np.concatenate([np.zeros(0, np.int32), *places]))
    owner = np.repeat(np.arange(len(texts)), sizes)
    spelled = np.bincount(owner, ~found.same[every], len(texts)) == 0
    kept = spelled[owner]
    every, owner, sizes = every[kept], owner[kept], sizes * spelled
    n_links = np.diff(found.ends, prepend=0)
    total = lambda values: np.bincount(owner, values[every], len(texts)).astype(np.int64).tolist()
    ends, listed = np.cumsum(sizes).tolist(), every.tolist()
    digests = [hashlib.sha256(b";".join(map(found.texts.__getitem__, listed[e - n : e]))).hexdigest() if n else "" for n, e in zip(sizes.tolist(), ends, strict=True)]
    pairs, links = np.unique(found.pairs, return_inverse=True)
    uses = np.repeat(np.bincount(every, minlength=len(found.texts)), n_links)
    counts = np.bincount(links, uses, len(pairs)).astype(np.int64)
    documents = zip(ids, total(found.n_a), total(found.n_b), total(found.n_groups), total(n_links), digests, strict=True)
    return _row(number, list(documents), pairs, counts, sizes, every, n_links, links, np.ones(len(links)))


def _row(number: int, documents: list[tuple], pairs: np.ndarray, counts: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*documents), _DOCUMENT, strict=True)]
    listed = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    found = listed(pa.StructArray.from_arrays(columns, [name for name, _ in _DOCUMENT]))
    packed = [pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in arrays]
    return pa.RecordBatch.from_arrays([pa.array([number]), found, listed(pa.array(pairs, pa.int64())), listed(pa.array(counts, pa.int64())), *packed], schema=_BLOCK)


def _short_texts(documents: DataFrame, paths: tuple[str, str]) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number, ids, texts, size = aligner(*paths), TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > BLOCK_CHARS:
                    yield block_of(number, ids, texts, own)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield block_of(number, ids, texts, own)

    return documents.mapInArrow(align, _BLOCK_TYPES)


_FRAGMENT = "row long, doc_id long, part long, head string, closed boolean, text binary, n_a long, n_b long, n_groups long, pairs binary, counts binary, same boolean, tail string"


def _fragment_row(f: Fragment) -> dict:
    c = f.closed
    if c is None:
        return {"head": f.head, "closed": False, "tail": f.tail, "text": None, "n_a": 0, "n_b": 0, "n_groups": 0, "pairs": None, "counts": None, "same": True}
    return c._asdict() | {"head": f.head, "closed": True, "tail": f.tail, "pairs": c.pairs.tobytes(), "counts": c.counts.tobytes()}


def _fragment(row: dict) -> Fragment:
    if not row["closed"]:
        return Fragment(row["head"], None, row["tail"])
    numbers = [np.frombuffer(row[c], np.int64) for c in ("pairs", "counts")]
    return Fragment(row["head"], Groups(row["text"], row["n_a"], row["n_b"], row["n_groups"], *numbers, row["same"]), row["tail"])


def _long_texts(documents: DataFrame, paths: tuple[str, str], range_chars: int) -> DataFrame:
    """Cuts texts into ranges, aligns these in any task, and joins ``JOINED`` neighbours at a time."""
    spark = documents.sparkSession
    columns = [c.split()[0] for c in _FRAGMENT.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row, doc_id, text in rows.itertuples(index=False):
                for part, at in enumerate(range(0, len(text), range_chars)):
                    yield pd.DataFrame({"row": [row], "doc_id": [doc_id], "part": [part], "text": [" " * (at == 0) + text[at : at + range_chars]]})

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.to_dict("records"):
                yield pd.DataFrame([r | _fragment_row(aligner(*paths).fragment(r["text"]))])[columns]

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = aligner(*paths).join([_fragment(r) for r in rows.sort_values("part").to_dict("records")])
        return pd.DataFrame([{"row": key[0], "doc_id": rows["doc_id"].iloc[0], "part": key[1]} | _fragment_row(found)])[columns]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                g = aligner(*paths).whole(_fragment(r))
                used = slice(None if g.same else 0)
                pairs, counts = g.pairs[used], g.counts[used]
                written = hashlib.sha256(g.text).hexdigest()
                document = (r["doc_id"], g.n_a, g.n_b, g.n_groups, int(counts.sum()), written) if g.same else (r["doc_id"], 0, 0, 0, 0, "")
                yield _row(-1 - r["row"], [document], pairs, counts, np.ones(1), np.zeros(1), np.array([len(pairs)]), np.arange(len(pairs)), counts)

    rows = documents.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "text")
    ranges = rows.mapInPandas(cut, "row long, doc_id long, part long, text string")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fragments = ranges.repartition(parts, "row", "part").mapInPandas(align, _FRAGMENT)
    longest = documents.agg(F.max(F.char_length("text"))).first()[0] or 0
    left = -(-longest // range_chars)
    while left > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / JOINED).alias("_part")).applyInPandas(join, _FRAGMENT)
        left = -(-left // JOINED)
    return fragments.mapInArrow(finish, _BLOCK_TYPES)


def align_documents(documents: DataFrame, byte_path: str, piece_path: str, *, range_chars: int = RANGE_CHARS) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``byte_path`` is a byte-level tokenizer file (A), ``piece_path`` a model of pieces with
    byte fallback (B). Both encode the text with a space before it, without special tokens.
    Groups end where tokens of both end. A link joins an A and a B token that share bytes. ``count_sum`` adds
    up how many links of the corpus join the same two ids, over the text's links, and ``n_best``
    counts links whose ids are joined as often as any with that B id.

    Null and empty texts, and those that the tokens don't spell, have zeros and an empty digest, and their links
    count nowhere. Rows with the same doc_id are texts of their own. Further columns are ignored.
    """
    spark, paths = documents.sparkSession, (byte_path, piece_path)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.char_length("text") > range_chars, F.lit(False))
    path = scratch_path(spark, "token-links")
    found = {"short": _short_texts(documents.where(~is_long), paths), "long": _long_texts(documents.where(is_long), paths, range_chars)}
    for name, blocks in found.items():
        blocks.write.option("compression", "zstd").option("maxRecordsPerFile", BLOCKS_TOGETHER).parquet(f"{path}/{name}")
    blocks = spark.read.parquet(*(f"{path}/{name}" for name in found))
    tasks = -(-max(1, blocks.count()) // BLOCKS_TOGETHER)

    counts = blocks.select("block", F.explode(F.arrays_zip("pairs", "counts")).alias("_c")).select("block", "_c.*")
    totals = counts.groupBy("pairs").agg(F.sum("counts").alias("total"))
    best = totals.groupBy((F.col("pairs") % (1 << 32)).alias("b")).agg(F.max("total").alias("most"))
    # One row for each id of a vocabulary, whatever the corpus.
    totals = totals.withColumn("b", F.col("pairs") % (1 << 32)).join(F.broadcast(best), "b")
    replies = counts.join(totals, "pairs").repartition(tasks, "block").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pairs", "total", (F.col("total") == F.col("most")).alias("best")))).alias("_r"))
    replies = replies.select("block", F.col("_r.total").alias("totals"), F.col("_r.best").alias("best"))
    kept = "block", "documents", "sizes", "words", "link_sizes", "links", "weights"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in _DOCUMENT]
        for batch in batches:
            for i in range(batch.num_rows):
                sizes, words, link_sizes, links, weights = (np.frombuffer(batch.column(c)[i].as_py(), np.int32) for c in kept[2:])
                listed = lambda name: np.asarray(batch.column(name)[i].values.to_numpy(zero_copy_only=False)) if batch.column(name)[i].is_valid else np.zeros(0, np.int64)
                owner, text = np.repeat(np.arange(len(link_sizes)), link_sizes), np.repeat(np.arange(len(sizes)), sizes)
                sums = []
                for values in (listed("best"), listed("totals")):
                    of_word = np.zeros(len(link_sizes), np.int64)
                    np.add.at(of_word, owner, values[links].astype(np.int64) * weights)
                    of_text = np.zeros(len(sizes), np.int64)
                    np.add.at(of_text, text, of_word[words])
                    sums.append(pa.array(of_text))
                found = batch.column("documents")[i].values
                columns = dict(zip(names, found.flatten(), strict=True)) | {"n_best": sums[0], "count_sum": sums[1]}
                yield pa.RecordBatch.from_pydict({c: columns[c] for c in (*names[:-1], "n_best", "count_sum", names[-1])})

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return blocks.select(*kept).repartition(tasks, "block").join(replies, "block", "left").mapInArrow(add_up, schema)
