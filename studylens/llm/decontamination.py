"""Benchmark decontamination that also catches re-parameterised questions.

Texts are turned into templates: numbers, names and units become placeholders of
their type, so a question with other values keeps its template.  Short windows of the
templates are joined by hash with those of the benchmark.  A document holds an item if
windows in the same order cover most of it, in which each value of the item stands for
one value in the document.  Items too short for a window are looked for as they are written.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from studylens.config import ensure_checkpoint_dir
from studylens.llm.surrogates import KIND
from studylens.llm.words import LONGEST_KEPT, made_once, share

WINDOW = 5
# Windows with fewer ordinary words say too little without their values, so these count as they are written.
LEAST_WORDS = 2
# Up to so many words may be put in or left out at one place.  With more, windows in another order would count.
MOST_ADDED = 2 * WINDOW - 1
# The filter of benchmark windows has this many bits, whatever the benchmark's size.
FILTER_BITS = 1 << 24
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
# Each letter of scripts without spaces (Thai, Lao, Burmese, Khmer, Japanese, Chinese) is a word.
UNSPACED = re.compile("[\u0e01-\u0e4e\u0e81-\u0ece\u1000-\u103f\u1780-\u17d3\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\U00020000-\U0003ffff]")
LINE_END = "\0"
MARKS = punctuation.replace("%", "")
NUMBER, UNIT, NAME = 1, 2, 3
NUMBER_WORDS = set("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
                   "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred "
                   "thousand million billion half dozen".split())
UNITS = set("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre "
            "kilometres kilometer kilometers mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces "
            "ml l litre litres liter liters gallon gallons s sec min h hr hrs second seconds minute minutes hour hours "
            "day days week weeks month months year years mph kmh % percent degrees celsius fahrenheit dollar dollars "
            "euro euros cent cents usd eur gbp w kw v a hz j kj n pa kpa mol".split())
# Where a sentence holds one of these, all nouns have capitals, so only common first names tell who is meant.
GERMAN = set("der das dem des und ist ein eine einen einem einer eines nicht mit für auf im zum zur von vom bei aus nach wie "
             "viele warum wer wo welche welcher welches sind wird werden hat wurde".split())
# Which capitalised words are names: none, those within a sentence, or all.
NO_NAMES, WITHIN, ALL = 0, 1, 2
# The form of whole short items.
WHOLE = 3
WINDOW_SCHEMA = "array<struct<window: long, at: int, kinds: array<byte>, values: array<long>>>"


def _packed(low: str, kind: int, ends: bool, real: bool, given: bool = False) -> int:
    number = xxh64_intdigest(low.encode("utf-8", "replace")) >> 7 << 6
    return number | (low in GERMAN) << 5 | given << 4 | kind << 2 | ends << 1 | real


def word_facts(word: str) -> int:
    """A word's hash and, in the last six bits, whether it is in ``GERMAN``, whether it is a common first name, the
    placeholder type it can have (two bits), whether it ends a sentence, and whether it is a word."""
    if word.islower() and word.isalpha():
        return _packed(word, NUMBER if word in NUMBER_WORDS else UNIT if word in UNITS else 0, False, True)
    if word == LINE_END:
        return 2
    bare = word.strip(MARKS)
    if not bare.isalnum():
        bare = "".join(c for c in bare if c.isalnum() or c == "%")
    low, last = bare.lower(), word.rstrip("\"')]»”’")[-1:]
    kind = 0
    if bare and (bare[0].isdigit() or low in NUMBER_WORDS):
        kind = NUMBER
    elif low in UNITS:
        kind = UNIT
    elif bare[:1].isupper() and (len(bare) > 1 and not bare.isupper()):
        kind = NAME
    return _packed(low, kind, last in tuple(".!?:"), bool(bare), bare in KIND)


class WordFacts(dict):
    """The facts of each word, kept once computed; :func:`template` empties it when it has grown large."""

    LIMIT = 500_000

    def __missing__(self, word: str) -> int:
        found = word_facts(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found


def read_words(text: str, known: WordFacts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The value of each word, the placeholder type it can have, and whether it opens a sentence."""
    if len(known) > known.LIMIT:
        known.clear()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    words = text.replace("\n", f" {LINE_END} ").split()
    facts = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    ends, real = np.cumsum(facts >> 1 & 1), np.flatnonzero(facts & 1)
    before = np.where(real > 0, ends[real - 1], 0) if len(real) else real
    facts, opening = facts[real], np.diff(before, prepend=-1) > 0
    kind = facts >> 2 & 3
    if (facts & 32).any():
        german = np.logical_or.reduceat(facts & 32 > 0, np.flatnonzero(opening))[np.cumsum(opening) - 1]
        given = facts & 16 > 0
        # A first name, or the word after one.
        kind[(kind == NAME) & german & ~(given | np.concatenate([[False], given[:-1]]))] = 0
    return facts >> 6, kind, opening


def template(value: np.ndarray, kind: np.ndarray, opening: np.ndarray, names: int) -> tuple[np.ndarray, np.ndarray]:
    """The value and type of each word of the template; type 0 is an ordinary word.

    A unit counts only after a number.  Within a sentence a capital tells a name; where
    one opens, it may be any word, so ``names`` says whether these count.  Names in a
    row are one name.
    """
    if not len(value):
        return value, kind
    after_number = np.concatenate([[False], kind[:-1] == NUMBER])
    ordinary = (kind == NAME) & (opening if names == WITHIN else names == NO_NAMES)
    kind = np.where(((kind == UNIT) & ~after_number) | ordinary, 0, kind)
    starts = np.flatnonzero(~((kind == NAME) & ~opening & np.concatenate([[False], kind[:-1] == NAME])))
    return np.add.reduceat(value, starts), kind[starts]


def _hashed(columns: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = (hashes ^ column) * np.uint64(MULTIPLIER)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def windows(value: np.ndarray, kind: np.ndarray, names: int) -> np.ndarray:
    """The hash of the template at every place, or of the values themselves where ordinary words are few.

    Templates in which all capitalised words are names match only each other.
    """
    n = len(value) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    value = value.astype(np.uint64)
    shown = np.where(kind > 0, kind.astype(np.uint64), value)
    hashes = _hashed([shown[i:i + n] for i in range(WINDOW)])
    words = np.concatenate([[0], np.cumsum(kind == 0)])
    few = np.flatnonzero(words[WINDOW:] - words[:-WINDOW] < LEAST_WORDS)
    if len(few):
        hashes[few] = _hashed([value[few + i] for i in range(WINDOW)])
    return ~hashes if names == ALL else hashes


def literal_hashes(value: np.ndarray, lengths: list[int]) -> Iterator[np.ndarray]:
    """For each length, the hashes of so many words as they are written, from every place."""
    powers, back = (np.cumprod(np.full(len(value), factor, np.uint64)) for factor in (MULTIPLIER, INVERSE))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value.astype(np.uint64) * powers)])
    for length in lengths:
        sums = total[length:] - total[:-length]
        yield _hashed([sums * back[:len(sums)], np.full(len(sums), length, np.uint64)])


def _described(value: np.ndarray, kind: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> list[dict]:
    return [{"window": int(hashes[i].view(np.int64)), "at": int(i), "kinds": kind[i:i + WINDOW].tolist(),
             "values": value[i:i + WINDOW].tolist()} for i in at]


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """item, form, length, window, at, kinds and values for all windows of the benchmark.

    Each item is taken with its names as ordinary words, so that copies in lower or upper
    case are found too, and as placeholders, without and with the words that open a
    sentence, so that a question about another person is found wherever the name stands.
    An item whose template is shorter than a window is also one window as a whole, in the
    form WHOLE.
    """
    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        facts = WordFacts()
        for series in texts:
            out = []
            for text in series:
                words, forms = read_words(text or "", facts), []
                for names in (NO_NAMES, WITHIN, ALL):
                    value, kind = template(*words, names)
                    hashes = windows(value, kind, names)
                    forms.append({"length": len(value), "windows": _described(value, kind, hashes, np.arange(len(hashes)))})
                n, whole = len(words[0]), []
                if 0 < len(value) < WINDOW:
                    hashes = next(literal_hashes(words[0], [n]))
                    whole = [{"window": int(hashes.view(np.int64)[0]), "at": 0, "kinds": [0] * n, "values": []}]
                out.append([*forms, {"length": n, "windows": whole}])
            yield pd.Series(out)

    found = F.pandas_udf(describe, f"array<struct<length: int, windows: {WINDOW_SCHEMA}>>")(F.col(text))
    forms = benchmark.where(F.col(item).isNotNull()).select(F.col(item).alias("item"), F.posexplode(found).alias("form", "f"))
    return forms.select("item", "form", "f.length", F.inline("f.windows"))


def window_filter(windows_: DataFrame) -> np.ndarray:
    """One bit for each half of each window's hash, in a table of fixed size."""
    bits = windows_.select(F.explode(F.array(*[bit + 1 for bit in _bits(F.col("window"))])).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, part in parts:
        table[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(part, np.uint8)
    return table


def _bits(window: Column) -> list[Column]:
    return [F.shiftrightunsigned(window, n) % FILTER_BITS for n in (8, 36)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", cover: float = 0.8) -> DataFrame:
    """``key``, ``item``, covered and changed for each benchmark item that a document holds.

    covered is the part of the item's words in matching windows, at least ``cover``;
    changed counts the item's values that differ in the document, so 0 is a literal
    copy.  Items whose template has fewer than five words match only literally.  Null and
    empty texts and rows with a null key match nothing.  Repeated rows give one result, and other columns play no part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark_windows(benchmark, item, item_text).checkpoint()
    lengths = [r["length"] for r in items.where(F.col("form") == WHOLE).select("length").distinct().collect()]
    context = docs.sparkSession.sparkContext
    shared, known = share(context, ()), context.broadcast(window_filter(items))

    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        facts, table = made_once(shared, WordFacts), known.value

        def met(hashes: np.ndarray) -> np.ndarray:
            good = np.ones(len(hashes), bool)
            for shift in (8, 36):
                bit = (hashes >> np.uint64(shift)) % np.uint64(FILTER_BITS)
                good &= (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            return np.flatnonzero(good)

        for series in texts:
            out = []
            for text in series:
                words, found = read_words(text or "", facts), []
                for names in (WITHIN, ALL):
                    value, kind = template(*words, names)
                    hashes = windows(value, kind, names)
                    found += _described(value, kind, hashes, met(hashes))
                for hashes in literal_hashes(words[0], lengths) if lengths else ():
                    # One place of each short item is enough.
                    found += [{"window": int(h), "at": 0, "kinds": [], "values": []}
                              for h in np.unique(hashes[met(hashes)]).view(np.int64)]
                out.append(found)
            yield pd.Series(out)

    found = F.pandas_udf(search, WINDOW_SCHEMA)(F.col(text))
    met = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.inline(found))
    met = met.select("doc", "window", F.col("at").alias("doc_at"), F.col("values").alias("doc_values"))
    return _verified(met.join(items, "window"), cover).select(
        F.col("doc").alias(key), F.col("item").alias(item), "covered", "changed")


def judge(found: list[dict], length: int, span: int) -> tuple[float, int]:
    """The part of an item's words that an occurrence covers, and how many of its values differ.

    A value of the item stands for the document's value that it meets most; several may
    stand for the same.  Words in a window that contradicts this don't count.
    """
    votes = Counter((s["kinds"], s["values"], s["doc_values"]) for w in found for s in w["slots"])
    meant = {}
    for kind, value, other in sorted(votes, key=lambda v: (votes[v], v[1] == v[2], v)):
        meant[kind, value] = other
    fit, unfit, changed = set(), set(), set()
    for w in found:
        if all(meant[s["kinds"], s["values"]] == s["doc_values"] for s in w["slots"]):
            fit.add(w["at"])
            changed |= {(s["kinds"], s["values"]) for s in w["slots"] if s["values"] != s["doc_values"]}
        else:
            unfit.add(w["at"])
    words, contradicted = ({at + i for at in places for i in range(span)} for places in (fit, unfit - fit))
    return len(words - contradicted) / length, len(changed)


def _verified(pairs: DataFrame, cover: float) -> DataFrame:
    """Put the windows of each occurrence together and judge what they cover of the item.

    Windows at the same distance between document and item are one run.  An occurrence is
    a run alone, or several whose distances differ little, as where words were put in.
    """
    def judged(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            yield pd.DataFrame([judge(*row) for row in zip(*columns)], columns=["covered", "changed"])

    slots = F.filter(F.arrays_zip("kinds", "values", "doc_values"), lambda s: s["kinds"] > 0)
    one = ["doc", "item", "form", "length", "span"]
    pairs = pairs.withColumns({"shift": F.col("doc_at") - F.col("at"), "span": F.size("kinds")})
    runs = pairs.groupBy(*one, "shift").agg(F.collect_set(F.struct("at", slots.alias("slots"))).alias("found"))
    by_shift = Window.partitionBy(*one).orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(by_shift) > MOST_ADDED, F.lit(False))
    runs = runs.withColumn("apart", apart.cast("int")).withColumn("near", F.sum("apart").over(by_shift))
    occurrences = runs.groupingSets([[*one, "near", "shift"], [*one, "near"]], *one, "near", "shift").agg(
        F.flatten(F.collect_list("found")).alias("found"))
    # Most pairs share a few common windows only and can't reach the cover.
    occurrences = occurrences.where(F.size(F.array_distinct("found.at")) * F.col("span") >= cover * F.col("length"))
    result = F.pandas_udf(judged, "covered double, changed int")("found", "length", "span")
    return occurrences.select("doc", "item", result.alias("result")).select("doc", "item", "result.*").where(
        F.col("covered") >= cover).groupBy("doc", "item").agg(F.max("covered").alias("covered"), F.min("changed").alias("changed"))
