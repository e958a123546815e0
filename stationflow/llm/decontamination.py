"""Benchmark passages in documents, found also when their numbers, names or units were changed.

Texts are read as templates: numbers, names and units become typed
placeholders.  Windows of five template words are joined by hash, and a
passage counts only if one value of the benchmark always became the same
value in the document.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import settle

WINDOW = 5
#: A window held by more items than this is a common phrase.
_COMMON = 4
#: A window with fewer words that are not placeholders matches only word for word, or next to one that has them.
_LITERALS = 2
_EDGE = b".,;:!?\"'()[]"
#: Marks, signs and currency that may stand before a number or name, as bytes of UTF-8.
_LEAD = _EDGE + "{<>~=#*+-$€£¥₹−–—“”„‘’«¿¡±≈".encode()
_LEADS = np.isin(np.arange(256), np.frombuffer(_LEAD, np.uint8))
#: Units of measure and money, read as such after a number.
UNITS = ("%", "cm", "cents", "days", "dollars", "euros", "feet", "g", "grams", "hours", "inches", "kg", "kilometers",
         "km", "liters", "m", "meters", "miles", "minutes", "mm", "months", "mph", "pounds", "seconds", "weeks", "years")
_NUMBER, _NAME, _UNIT = (np.uint64(xxhash.xxh64_intdigest(x, 1)) for x in ("number", "name", "unit"))
_EXACT, _STEP = np.uint64(xxhash.xxh64_intdigest("exact", 1)), np.uint64(0x9E3779B97F4A7C15)
#: What a word at each place of a window is multiplied by.
_PLACES = np.array([pow(int(_STEP), WINDOW - 1 - k, 1 << 64) for k in range(WINDOW)], np.uint64)
_RUN = "array<struct<kind int, word string>>"
_SCHEMA = f"array<struct<at int, window long, slots array<struct<word string, opens boolean>>, before {_RUN}, after {_RUN}>>"
#: Benchmark text, in characters, that one scan of the documents looks for.
_BLOCK_CHARS = 4_000_000


def word_hashes(texts: list[bytes]) -> dict[bytes, int]:
    """A hash for each word of ``texts``, lower-cased and without marks at its ends."""
    words = {w.strip(_EDGE) for t in texts for w in t.lower().split()}
    return {w: xxhash.xxh64_intdigest(w) | 1 for w in words}


def template(text: bytes, known: dict[bytes, int]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words, their hashes (0: not ``known``), the same with placeholders, which are placeholders, and which may be.

    What may be one is a word with a capital that opens a sentence: a name or not.
    """
    raw = text.split()
    words = [w.strip(_EDGE) for w in text.lower().split()]
    get = known.get
    plain = np.fromiter([get(w, 0) for w in words], np.uint64, len(words))
    # A word's first, second and last byte, from the words joined with two spaces.
    line = np.frombuffer(b"  ".join([*raw, b""]), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 2) - 2
    starts = np.concatenate(([0], ends[:-1] + 2))
    last = line[ends - 1]
    for i in np.flatnonzero(_LEADS[line[starts]]):
        starts[i] += len(raw[i]) - len(raw[i].lstrip(_LEAD))
    first, second = line[starts], line[starts + 1]
    number = (first >= 48) & (first <= 57)
    # Any word has a capital at the start of a sentence.
    inner = np.concatenate(([False], ~np.isin(last[:-1], np.frombuffer(b".!?:", np.uint8))))
    capital = (first >= 65) & (first <= 90) & (second >= 97)
    name = inner & capital
    unit = np.zeros(len(plain), bool)
    for i in np.flatnonzero(number[:-1]) + 1:
        unit[i] = words[i].decode(errors="replace") in UNITS
    ids = plain.copy()
    ids[number], ids[name], ids[unit] = _NUMBER, _NAME, _UNIT
    slots = number | name | unit
    return words, plain, ids, slots, capital & ~slots


def _windows(text: bytes | None, known: dict[bytes, int], wanted: np.ndarray | None, longest: int | None = None) -> list[dict]:
    """The windows of a text, each with the placeholders that stand before and after it without a gap, ``longest`` at most."""
    if not text or len(text.split(None, WINDOW - 1)) < WINDOW:
        return []
    words, plain, ids, slots, opens = template(text, known)
    n = len(words) - WINDOW + 1
    code, full, free = np.zeros(n, np.uint64), np.ones(n, bool), np.zeros(n, np.int8)
    usable = (ids > 0) | opens
    for k in range(WINDOW):
        code = code * _STEP + ids[k: k + n]
        full &= usable[k: k + n]
        free += slots[k: k + n]
    dense = np.flatnonzero(free > WINDOW - _LITERALS)
    at = np.flatnonzero(full & (free <= WINDOW - _LITERALS))
    code, free, named = code[at], free[at], np.zeros(len(at), np.int8)
    # A window counts once for each way to read the words that open sentences: as they are, or as names.
    for k in range(WINDOW):
        also = np.flatnonzero(opens[at + k] & (free < WINDOW - _LITERALS))
        if len(also):
            more = at[also]
            code = np.concatenate([code, code[also] + (_NAME - ids[more + k]) * _PLACES[k]])
            at, free = np.concatenate([at, more]), np.concatenate([free, free[also] + 1])
            named = np.concatenate([named, named[also] | 1 << k])
    if len(dense):
        exact = np.full(len(dense), _EXACT)
        for k in range(WINDOW):
            exact = exact * _STEP + plain[dense + k]
        told = np.all([plain[dense + k] > 0 for k in range(WINDOW)], axis=0)
        at, code = np.concatenate([at, dense[told]]), np.concatenate([code, exact[told]])
        named = np.concatenate([named, np.zeros(told.sum(), np.int8)])
    if wanted is not None:
        hit = wanted[np.minimum(np.searchsorted(wanted, code), len(wanted) - 1)] == code
        at, code, named = at[hit], code[hit], named[hit]
    kind = np.select([ids == _NUMBER, ids == _NAME, ids == _UNIT], [1, 2, 3]) * slots
    reach = len(words) if longest is None else longest

    def run(places: range) -> list[dict]:
        return [{"kind": int(kind[k]), "word": words[k].decode(errors="replace")}
                for k in itertools.takewhile(kind.__getitem__, places)]

    return [{"at": i, "window": c, "before": run(range(i - 1, max(i - 1 - reach, -1), -1)),
             "after": run(range(i + WINDOW, min(i + WINDOW + reach, len(words)))), "slots": [
        {"word": words[i + k].decode(errors="replace"), "opens": not slots[i + k]}
        for k in range(WINDOW) if slots[i + k] or m >> k & 1]}
        for i, c, m in zip(at.tolist(), code.view(np.int64).tolist(), named.tolist())]


def template_windows(text: Column, known: dict[bytes, int], wanted: np.ndarray | None = None, longest: int | None = None) -> Column:
    """The windows of a text whose words are all ``known`` or placeholders; with ``wanted``, only such hashes."""
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_windows(t, known, wanted, longest) for t in texts], dtype=object)

    find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(find, _SCHEMA)(F.encode(text, "UTF-8"))


def _telling(windows: list[dict], words: int, held: dict[int, int], least: float) -> list[int]:
    """The windows of an item of which a document with at least ``least`` of its words has one or more.

    The commonest phrases, those in ``held`` by the number of items, are left
    out as long as all left out cover less than that together, with the
    placeholders next to them.
    """
    covered, told = set(), {w["window"] for w in windows}
    for code in sorted(told & held.keys(), key=lambda c: (-held[c], c)):
        for w in windows:
            if w["window"] == code:
                covered |= set(range(w["at"] - len(w["before"]), w["at"] + WINDOW + len(w["after"])))
        if len(covered) / words >= least:
            break
        told.discard(code)
    return sorted(told)


def _telling_windows(text: Column, known: dict[bytes, int], held: dict[int, int], least: float) -> Column:
    """``_telling`` for the texts of items."""
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_telling(_windows(t, known, None), max(len(t.split()), 1), held, least) for t in texts], dtype=object)

    find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(find, "array<long>")(F.encode(text, "UTF-8"))


def _extended(at: int, window: dict, values: dict[str, set[str]]) -> tuple[list[int], bool]:
    """Places that a window's neighbouring placeholders cover, as long as they agree in kind and with ``values``; and whether any changed."""
    places, changed = [], False
    for side, step in (("before", -1), ("after", 1)):
        for n, (was, is_) in enumerate(zip(window[f"item_{side}"], window[side]), 1):
            if was["kind"] != is_["kind"] or values.get(was["word"], {is_["word"]}) != {is_["word"]}:
                break
            values[was["word"]] = {is_["word"]}
            places.append(at + n * step)
            changed |= was["word"] != is_["word"]
    return places, changed


def _consistent(windows: Column) -> Column:
    """Struct of the ``places`` of an occurrence's windows that count, and whether values ``changed``.

    None counts if a value became different ones.  A word that opens a
    sentence is no name if it became different ones, so only the windows
    that read it as a name fall away.  Placeholders next to a window that
    counts do so too, so passages of little but numbers are covered.
    """
    def check(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for found in batches:
            rows = []
            for windows in found:
                group = [(w["item_at"], [(p["was"], p["is"], p["opens"]) for p in w["pairs"]], w) for w in windows]
                sure, all_ = {}, {}
                for was, is_, opens in (p for _, pairs, _ in group for p in pairs):
                    all_.setdefault(was, set()).add(is_)
                    if not opens:
                        sure.setdefault(was, set()).add(is_)
                kept = [] if any(len(v) > 1 for v in sure.values()) else [
                    g for g in group if not any(o and len(all_[was]) > 1 for was, _, o in g[1])]
                more = [_extended(at, w, sure) for at, _, w in sorted(kept, key=lambda g: g[0])]
                rows.append((sorted({at for at, *_ in kept} | {p for places, _ in more for p in places}),
                             any(was != is_ for _, pairs, _ in kept for was, is_, _ in pairs) or any(c for _, c in more)))
            yield pd.DataFrame(rows, columns=["places", "changed"])

    check.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(check, "places array<int>, changed boolean")(windows)


def _block_leaks(docs: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """Leaks in ``doc, digest, doc_text`` of a block of benchmark items whose size is bounded."""
    texts = [bytes(r[0]) for r in items.select(F.encode("item_text", "UTF-8")).collect()]
    known, longest = word_hashes(texts), max((len(t.split()) for t in texts), default=0)
    holders = Counter(w for t in set(texts) for w in {w["window"] for w in _windows(t, known, None)})
    wanted = np.unique(np.array([*holders] or [0], np.int64).view(np.uint64))
    common = {w: n for w, n in holders.items() if n > _COMMON}
    of_items = items.select("item", _telling_windows(F.col("item_text"), known, common, least).alias("telling"), F.size(F.split(F.trim(F.regexp_replace("item_text", r"\s+", " ")), " ")).alias("words"),
                            F.inline(template_windows(F.col("item_text"), known))).withColumnsRenamed(
        {"at": "item_at", "slots": "item_slots", "before": "item_before", "after": "item_after"})
    of_docs = docs.select("doc", "digest", F.inline(template_windows(F.col("doc_text"), known, wanted, longest)))
    # One occurrence: windows at the same distance in both texts.
    pairs = F.transform(F.arrays_zip(F.col("item_slots").alias("was"), F.col("slots").alias("is")), lambda p: F.struct(
        p["was"]["word"].alias("was"), p["is"]["word"].alias("is"), (p["was"]["opens"] | p["is"]["opens"]).alias("opens")))
    met = of_docs.join(of_items, "window")
    if common:
        # Pairs that share no more than common phrases never meet; the others are then looked at with all their windows.
        of_docs = settle(of_docs, "windows")
        some = of_docs.select("doc", "digest", "window").join(of_items.where(F.array_contains("telling", F.col("window"))).select(
            "item", "window"), "window").select(F.col("doc").alias("of"), F.col("digest").alias("of_digest"),
            F.col("item").alias("of_item")).distinct()
        both = some.join(of_items, F.col("item").eqNullSafe(F.col("of_item"))).withColumnRenamed("window", "item_window")
        met = of_docs.join(both, F.col("doc").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")) & (
            F.col("window") == F.col("item_window")))
    found = met.groupBy("doc", "digest", "item", "words", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct("item_at", pairs.alias("pairs"), "item_before", "item_after", "before", "after")).alias("windows"))
    found = found.select("doc", "digest", "item", "words", _consistent(F.col("windows")).alias("kept")).where(
        F.size("kept.places") > 0).groupBy("doc", "digest", "item", "words").agg(
        F.array_distinct(F.flatten(F.collect_set("kept.places"))).alias("places"), F.max("kept.changed").alias("changed"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + WINDOW - 1)))))
    return found.select("doc", "digest", "item", (covered / F.col("words")).alias("similarity"), "changed").where(
        F.col("similarity") >= least)


def _as_plain(piece: Column) -> Column:
    """Words in lower case, without marks at their ends, one space between them."""
    marks = F.lit(_EDGE.decode())
    return F.array_join(F.transform(F.split(F.trim(F.regexp_replace(F.lower(piece), r"\s+", " ")), " "), lambda w: F.trim(w, marks)), " ")


def _short_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leaks of items of under ``WINDOW`` words: sentences or lines that are the item, a single word only as a whole text."""
    alone = docs.select("doc", "digest", "doc_text", F.explode(F.array_distinct(
        F.split("doc_text", r"[.:;!?\n]+"))).alias("piece")).where(F.trim("piece").rlike(rf"^\S+(\s+\S+){{0,{WINDOW - 1}}}$"))
    said = alone.select("doc", "digest", _as_plain(F.col("piece")).alias("said"), _as_plain(F.regexp_replace(
        "doc_text", r"[.:;!?\n]+", " ")).alias("all"))
    wanted = items.select("item", _as_plain(F.regexp_replace("item_text", r"[.:;!?\n]+", " ")).alias("said"))
    found = said.join(wanted, "said").where((F.instr("said", " ") > 0) | (F.col("said") == F.col("all")))
    return found.select("doc", "digest", "item", F.lit(1.0).alias("similarity"), F.lit(False).alias("changed")).distinct()


def _leaks(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str, item_text: str, least: float) -> DataFrame:
    """``doc, digest, item, similarity, changed``; ``digest`` tells texts apart that share a key."""
    docs = docs.select(docs[key].alias("doc"), F.xxhash64(docs[text]).alias("digest"), docs[text].alias("doc_text"))
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("item"), F.col(item_text).alias("item_text"))
    long = F.size(F.split(F.trim(F.regexp_replace("item_text", r"\s+", " ")), " ")) >= WINDOW
    size = items.agg(F.sum(F.length("item_text")).alias("chars"), F.count(F.when(~long & F.col("item_text").rlike(r"\w"), 1)).alias("short")).first()
    blocks = 1 + (size["chars"] or 0) // _BLOCK_CHARS
    block = F.pmod(F.xxhash64("item", "item_text"), F.lit(blocks))
    found = [_block_leaks(docs, items.where(long & (block == b)), least) for b in range(blocks)]
    if size["short"]:
        found.append(_short_leaks(docs, items.where(~long & F.col("item_text").rlike(r"\w"))))
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text", least: float = 0.8) -> DataFrame:
    """Pairs of ``doc`` and ``item`` where the document holds at least ``least`` of the item's words.

    ``similarity`` is that share, counted in words that matching windows
    cover; ``changed`` says that numbers, names or units differ.  An item of
    two to four words counts where it is a sentence or line of its own, word
    for word; an item of one word only where it is the whole text.  NULL
    texts match nothing.  Different texts that share a key are looked at
    each on its own; the pair then has the figures of the likest.
    A large benchmark is looked for in blocks of four million characters.
    """
    return _leaks(docs, benchmark, key, text, item, item_text, least).groupBy("doc", "item").agg(
        F.max(F.struct("similarity", "changed")).alias("m")).select("doc", "item", "m.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a benchmark item, as ``benchmark_leaks`` finds them; a NULL key is a key."""
    leaks = _leaks(docs, benchmark, key, text, item, item_text, least).select("doc", "digest").distinct()
    return docs.join(leaks, docs[key].eqNullSafe(leaks["doc"]) & (F.xxhash64(docs[text]) == leaks["digest"]), "left_anti")
