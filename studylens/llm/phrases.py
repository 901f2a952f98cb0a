"""Phrases whose words stand together more often than chance, by counts of every run of words.

All occurrences of all phrases are counted through the suffixes of the text, each cut
after ``longest`` words.  The suffixes are partitioned by the words they begin with: a
prefix that more suffixes share than fit a memory budget is split by its next word, and
small ones are gathered.  Each partition builds the tree of its suffixes on its own, and
the sum of the leaves below a node is the count of the node's phrase.

A suffix is also cut where two neighbouring words are rare together, since no phrase
across that place can be frequent.  Which pairs are rare is told by counting hashed pairs,
so a suffix may stay longer than it need be, but is never too short.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from studylens.config import ensure_checkpoint_dir
from studylens.llm.words import made_once, share
from studylens.operators.joins import join_small

# ASCII capitals in lower case, tabs as spaces; what ends a piece becomes a byte that no UTF-8 text holds.
STOP, SPACE = 255, 32
STOPS = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes.maketrans(bytes(range(65, 91)) + b"\t" + STOPS, bytes(range(97, 123)) + b" " + bytes([STOP]) * len(STOPS))
# Pairs of words are counted in 2 ** PAIR_BITS places; one bit of each place is sent to the executors, 16 MB in all.
PAIR_BITS = 27
WORD_BITS = 15
SUFFIXES_AT_ONCE = 200_000
# Random factors for the letters of a word by their place; those of very long words repeat.
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _letters(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").translate(LETTERS)


def _pairs(letters: bytes, lang: str) -> np.ndarray:
    """The place in which each word and the next one are counted; -1 where a piece ends between them."""
    data = np.frombuffer(letters, np.uint8)
    inside = np.concatenate([[False], (data != SPACE) & (data != STOP), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if len(starts) < 2:
        return np.zeros(0, np.int64)
    first = np.cumsum(sizes) - sizes
    within = (np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)) & 255
    hashes = np.add.reduceat((data[inside[1:-1]] + np.uint64(1)) * FACTORS[within], first)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    own = np.uint64(xxh64_intdigest(lang.encode()) >> 1)
    mixed = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) * FACTORS[0] + hashes[1:] + own
    piece = np.searchsorted(np.flatnonzero(data == STOP), starts)
    places = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - PAIR_BITS)
    return np.where(piece[:-1] == piece[1:], places.astype(np.int64), -1)


def frequent_pairs(texts: DataFrame, least: int) -> dict[int, bytes]:
    """Which places count ``least`` pairs of words or more, as bits in pieces of 2 ** WORD_BITS."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_pairs(_letters(text), lang) for lang, text in zip(batch["lang"], batch["text"])]
            place, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
            yield pd.DataFrame({"place": place[place >= 0].astype(np.int32), "n": n[place >= 0]})

    counts = texts.mapInPandas(places, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bits = counts.groupBy(F.shiftright("place", WORD_BITS).alias("piece")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND((1 << WORD_BITS) - 1).cast("long")).alias("bits"))
    return {row["piece"]: bytes(row["bits"]) for row in bits.toLocalIterator()}


def _as_flags(pieces: dict[int, bytes]) -> np.ndarray:
    flags = np.zeros((1 << PAIR_BITS - WORD_BITS, 1 << WORD_BITS - 3), np.uint8)
    for place, bits in pieces.items():
        flags[place] = np.frombuffer(bits, np.uint8)
    return flags.ravel()


def suffixes(texts: DataFrame, pairs: dict[int, bytes], longest: int) -> DataFrame:
    """lang, suffix and n: how often each suffix of a piece occurs, cut after ``longest`` words or at a rare pair."""
    shared = share(texts.sparkSession.sparkContext, pairs)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flags = made_once(shared, _as_flags)
        counts: defaultdict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pd.DataFrame]:
            for lang, of_lang in counts.items():
                yield pd.DataFrame({"lang": lang, "suffix": [s.decode("utf-8") for s in of_lang], "n": list(of_lang.values())})
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                letters = _letters(text)
                words, places = letters.replace(bytes([STOP]), b" ").split(), _pairs(letters, lang)
                joined = (places >= 0) & (flags[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0)
                # How many words each suffix has: as many as follow without a rare pair.
                sizes = np.ones(len(words), np.int64)
                for _ in range(longest - 1):
                    sizes[:-1] = np.where(joined, np.minimum(sizes[1:] + 1, longest), 1)
                for start in range(0, len(words), SUFFIXES_AT_ONCE):
                    part = enumerate(sizes[start:start + SUFFIXES_AT_ONCE].tolist(), start)
                    counts[lang].update([words[at] if size == 1 else b" ".join(words[at:at + size]) for at, size in part])
                    if sum(map(len, counts.values())) > SUFFIXES_AT_ONCE:
                        yield from rows()
        yield from rows()

    return texts.mapInPandas(found, "lang string, suffix string, n long").groupBy("lang", "suffix").agg(F.sum("n").alias("n"))


def partitioned(leaves: DataFrame, longest: int, budget: int) -> tuple[DataFrame, int]:
    """The suffixes with ``depth``, the words of the prefix they are partitioned by, and the number of partitions.

    A prefix of more than ``budget`` different suffixes is split by its next word.
    """
    leaves = leaves.withColumn("depth", F.lit(1))
    for depth in range(1, longest):
        rows = leaves.withColumn("prefix", F.when(F.col("depth") == depth, F.substring_index("suffix", " ", depth)))
        sizes = rows.where("prefix is not null").groupBy("lang", "prefix").count()
        full = sizes.where(F.col("count") > budget).select("lang", "prefix", F.lit(True).alias("full")).checkpoint()
        if full.isEmpty():
            break
        leaves = join_small(rows, full, ["lang", "prefix"], "left").withColumn(
            "depth", F.when(F.col("full"), depth + 1).otherwise(F.col("depth"))).drop("full", "prefix")
    return leaves, leaves.count() // budget + 1


def phrase_counts(leaves: DataFrame, least: int, longest: int, budget: int) -> DataFrame:
    """lang, phrase, words and n of every phrase that occurs ``least`` times, from the totals of suffixes."""
    leaves, parts = partitioned(leaves, longest, budget)

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come in order, so that the open path of the tree is all that is held.
        path: list[list] = []
        out: list[tuple] = []

        def close(keep: int) -> None:
            while len(path) > keep:
                lang, words, n, depth = path.pop()
                if path:
                    path[-1][2] += n
                # What is above the partition's own prefix has leaves in other partitions too.
                if n >= least or len(words) < depth:
                    out.append((lang, " ".join(words), len(words), n))

        for batch in batches:
            for lang, suffix, n, depth in zip(batch["lang"], batch["suffix"], batch["n"], batch["depth"]):
                words = suffix.split(" ")
                same = 0
                while (same < min(len(path), len(words)) and path[same][0] == lang and path[same][3] == depth
                       and path[same][1][-1] == words[same]):
                    same += 1
                close(same)
                path.extend([lang, words[:size], 0, depth] for size in range(same + 1, len(words) + 1))
                path[-1][2] += n
            if len(out) > SUFFIXES_AT_ONCE:
                yield pd.DataFrame(out, columns=["lang", "phrase", "words", "n"])
                out.clear()
        close(0)
        yield pd.DataFrame(out, columns=["lang", "phrase", "words", "n"])

    grouped = leaves.repartition(parts, "lang", F.expr("substring_index(suffix, ' ', depth)")).sortWithinPartitions(
        "lang", "depth", F.split("suffix", " "))
    nodes = grouped.select("lang", "suffix", "n", "depth").mapInPandas(trees, "lang string, phrase string, words int, n long")
    return nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _weakest_cut(candidates: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The candidates with score, l and r of the cut into two parts that explains them best.

    Scores are whole numbers, worked out with decimals of 38 digits.
    """
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"),
                             "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # One row for each language.
    scored = join_small(cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]), totals, "lang").withColumn(
        "score", F.expr("1000BD * n * total div (cast(l as decimal(19, 0)) * r)"))
    best = scored.groupBy("lang", "phrase", "n", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "n", "total", "best.score", "best.l", "best.r")


def _within(candidates: DataFrame) -> DataFrame:
    """lang, phrase and outer: the largest count of the longer candidates that hold a phrase."""
    words, size = F.split("phrase", " "), F.col("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice(words, at, n), " "))))
    held = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    return held.groupBy("lang", "phrase").agg(F.max("n").alias("outer"))


def find_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, top: int = 2000,
                 share: int = 100, budget: int = 250_000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the ``top`` phrases of each language.

    A phrase has 2 to ``longest`` words of one piece of text and occurs at least ``least``
    times.  Of the ways to cut it in two, the one with the lowest score counts: a times the
    language's words n, over the product of the parts' counts l and r, in thousandths.  A
    phrase inside a longer one that has ``share`` percent of its occurrences is left out.
    Ties go to the more frequent phrase, then to the first by code point.

    Documents without a language count as "und".  Null and empty texts have no words, and
    repeated rows count each time.  Other columns play no part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    leaves = suffixes(texts, frequent_pairs(texts, least), longest).checkpoint()
    # Each word begins one suffix.
    totals = leaves.groupBy("lang").agg(F.sum("n").alias("total"))
    counts = phrase_counts(leaves, least, longest, budget).checkpoint()
    candidates = counts.where("words > 1")
    kept = _weakest_cut(candidates, counts, totals).join(_within(candidates), ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (100 * F.col("outer") < share * F.col("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
