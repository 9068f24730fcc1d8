"""Near-duplicate documents by bottom-k sketches from one hash function.

A text's sketch is the k smallest hashes of its shingle set. Texts with equal
sets form one class, and classes are compared:

* inverted lists of retained values bring classes together. Two sets of
  similarity s keep about a share s of their values in common, so it is enough
  to list each class under its rarest values: common passages make no pairs;
* the sketch of the union estimates the similarity, and drops most others;
* full sets confirm every link.

First every class is compared with a few heads of one of its long lists only. What these links join needs no further
comparison within itself, so a large group of near copies costs some comparisons a member, not one for every pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from stormpanel.llm.frames import read_table, text_slices, written
from stormpanel.llm.shingles import shingle_sets

SIMILARITY = 0.75
SKETCH = 64
# Standard errors that sampling may take from an overlap before a link is missed: about one in a million.
CARE = 4.6
# Heads that stand for a list in the first round, about; shorter lists are compared in full.
HEADS = 16
# Lists longer than this are not compared in full: full sets give their members more selective lists.
LONG_LIST = 40
# Members of long lists meet in squares of about this many by as many.
BLOCK = 1024
# Of the pairs that a class makes in a square, so many of the most similar ones are confirmed before the others.
LIKELY = 2
_ERROR = CARE * (SKETCH * SIMILARITY * (1 - SIMILARITY)) ** 0.5


def _needed_overlap(size: Column) -> Column:
    """Sketch values that a set of `size` shares with any set similar to it; exact for sets smaller than a sketch."""
    exact = F.least(size * SIMILARITY, F.lit(SKETCH) - size / 3)
    return F.when(size < SKETCH, F.greatest(F.ceil(exact), F.lit(1))).otherwise(int(SKETCH * SIMILARITY - _ERROR))


def sketch_documents(documents: DataFrame) -> DataFrame:
    """doc_id, text_key (hash of the text), n_shingles, set_key (digest of the whole set) and sketch of each row."""
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for texts in text_slices(frame["text"]):
                sets = shingle_sets(texts)
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[done:done + len(texts)],
                    "text_key": frame["text_key"].iloc[done:done + len(texts)],
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "sketch": [s[:SKETCH].view(np.int64) for s in sets]})
                done += len(texts)

    return documents.select(F.col("doc_id").cast("string"), "text", F.xxhash64("text").alias("text_key")).mapInPandas(
        sketch, "doc_id string, text_key long, n_shingles long, set_key binary, sketch array<long>") \
        .withColumn("doc_id", F.col("doc_id").cast("long"))


def rare_values(sets: DataFrame, needed: Column) -> DataFrame:
    """Lists to search: value, class, size, rest and rarer, for the rarest `members` that a similar class must share one of.

    `needed` is how many members any two similar classes have in common; `rest` counts the members from this value on
    in order of rarity, which is the most that two classes share if this value is the first they have in common.
    `rarer` holds the class's values (at most SKETCH of them) that come just before this one: whoever shares one of
    them has met the class on a rarer list.
    """
    values = sets.select("class", F.explode("members").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("classes")).where("classes > 1")
    # Values of one class only come first in rarity and find nobody: they just take up places.
    places = sets.select("class", "size", (needed - 1).alias("left_over"))
    own = values.join(shared, "value").groupBy("class") \
        .agg(F.sort_array(F.collect_list(F.struct("classes", "value"))).alias("common")).join(places, "class")
    taken = F.greatest(F.size("common") - F.col("left_over"), F.lit(0)).cast("int")
    return own.select(F.posexplode(F.slice("common", 1, taken)).alias("place", "at"), "class", "size",
                      F.size("common").alias("held"), "common") \
        .select("at.value", "class", "size", (F.col("held") - F.col("place")).cast("long").alias("rest"),
                F.slice("common.value", F.greatest(F.col("place") - SKETCH + 1, F.lit(1)),
                        F.least("place", F.lit(SKETCH))).alias("rarer"))


def connected(links: DataFrame) -> DataFrame:
    """Component (smallest class) of every class in `links` (a, b): class, component.

    Each step hangs neighbours on the smallest class next to them, until every class hangs on its component's smallest.
    """
    def state(x: DataFrame) -> Row:
        return x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        after = written(smaller.select("a", F.col("low").alias("b"))
                        .union(smaller.where("b <> low").select("b", "low")).distinct(), "links")
        now = state(after)
        if now == before:
            break
        edges, before = after, now
    return edges.select(F.col("a").alias("class"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())


def _allowance(size_a: Column, size_b: Column) -> Column:
    """Common values that a similar pair's sketch may lack by chance: none if the union is no larger than a sketch."""
    union = (size_a + size_b) / (1 + SIMILARITY)  # the most that a similar pair's can be
    return F.sqrt(F.greatest(union - SKETCH, F.lit(0)) / F.greatest(union - 1, F.lit(1))) * _ERROR


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose union's sketch leaves a similarity of SIMILARITY possible."""
    sketches = classes.select("class", "members", "size")
    both = pairs.join(sketches.toDF("a", "sketch_a", "size_a"), "a").join(sketches.toDF("b", "sketch_b", "size_b"), "b")
    union = both.withColumn("union", F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH))
    common = F.size(F.array_intersect(F.array_intersect("union", "sketch_a"), "sketch_b"))
    allowance = _allowance(F.col("size_a"), F.col("size_b"))
    return union.where(common >= SIMILARITY * F.size("union") - allowance).select("a", "b")


def _padded(sketches: pd.Series, filler: int) -> np.ndarray:
    out = np.full((len(sketches), SKETCH), filler, np.int64)
    for row, values in zip(out, sketches):
        row[:len(values)] = values
    return out


def _shared_any(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Whether each two arrays of `left` and `right` have a value in common, as a matrix."""
    lengths = [*left.map(len), *right.map(len)]
    values, column = np.unique(np.concatenate([*left, *right, np.zeros(0, np.int64)]), return_inverse=True)
    held = np.zeros((len(lengths), len(values)), np.float32)
    held[np.repeat(np.arange(len(lengths)), lengths), column] = 1
    return held[:len(left)] @ held[len(left):].T > 0


def _met_in_squares(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """`_meetings` within lists and `_estimated` in one step, for long lists: members bring their sketches along once.

    Of two members in different components, one lies outside the list's largest component. So only such outsiders are
    compared with the list. Both sides are cut into blocks by a hash of the class, and one task compares two blocks: no
    task holds a whole list and only pairs that pass leave it. Two classes meet on their rarest common list. `likely`
    marks the most similar pairs of each outsider.
    """
    top = np.iinfo(np.int64).max

    def allowance(sizes: np.ndarray) -> np.ndarray:
        union = sizes / (1 + SIMILARITY)
        return np.sqrt(np.maximum(union - SKETCH, 0) / np.maximum(union - 1, 1)) * _ERROR

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        asks = frame["asks"].to_numpy()
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        size, rest, component, outside, names = (
            frame[c].to_numpy() for c in ("size", "rest", "component", "outside", "class"))
        i, j = left[:, None], right[None, :]
        possible = np.minimum(rest[i], rest[j]) * (1 + SIMILARITY) >= (size[i] + size[j]) * SIMILARITY
        possible &= (component[i] != component[j]) & (~outside[j] | (names[i] < names[j]))
        if possible.any():
            possible &= ~_shared_any(frame["rarer"].iloc[left], frame["rarer"].iloc[right])
        a, b = np.nonzero(possible)
        a, b = left[a], right[b]
        sketch_a, sketch_b = _padded(frame["members"], top), _padded(frame["members"], top - 1)
        passed, shares = [np.zeros(0, np.int64)], [np.zeros(0)]
        for at in range(0, len(a), 4096):
            i, j = a[at:at + 4096], b[at:at + 4096]
            merged = np.sort(np.concatenate([sketch_a[i], sketch_b[j]], axis=1), axis=1)
            twice = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] < top - 1)
            place = np.arange(1, 2 * SKETCH) - np.cumsum(twice, axis=1)  # in the union, from 0
            common = (twice & (place < SKETCH)).sum(axis=1)
            union = np.minimum(SKETCH, (merged < top - 1).sum(axis=1) - twice.sum(axis=1))
            similar = np.flatnonzero(common >= SIMILARITY * union - allowance(size[i] + size[j]))
            passed.append(at + similar)
            shares.append(common[similar] / union[similar])
        kept = np.concatenate(passed)
        a, b = a[kept], b[kept]
        place = pd.Series(np.concatenate(shares)).groupby(a).rank(method="first", ascending=False)
        return pd.DataFrame({"a": np.minimum(names[a], names[b]), "b": np.maximum(names[a], names[b]),
                             "likely": place.to_numpy() <= LIKELY})

    parts = lists.groupBy("value", "component").agg(F.count("*").alias("n"))
    blocks = parts.groupBy("value").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main")) \
        .withColumn("outsiders", F.col("n") - F.col("main.n")).where("outsiders > 0") \
        .select("value", F.col("main.component").alias("main"), F.ceil(F.col("outsiders") / BLOCK).alias("rows"),
                F.ceil(F.col("n") / BLOCK).alias("columns"))

    def squares(asks: bool, own: str, others: str) -> Column:
        block = F.pmod(F.xxhash64("class"), F.col(own))
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(others) - 1), lambda other: F.struct(
            (block if asks else other).alias("row"), (other if asks else block).alias("column"), F.lit(asks).alias("asks")))

    answers, questions = squares(False, "columns", "rows"), squares(True, "rows", "columns")
    return lists.join(blocks, "value").withColumn("outside", F.col("component") != F.col("main")) \
        .withColumn("square", F.explode(F.when(F.col("outside"), F.concat(answers, questions)).otherwise(answers))) \
        .join(classes.select("class", "members"), "class") \
        .select("value", "square.*", "class", "size", "rest", "rarer", "component", "outside", "members") \
        .groupBy("value", "row", "column").applyInPandas(compare, "a long, b long, likely boolean") \
        .groupBy("a", "b").agg(F.max("likely").alias("likely"))


def _full_sets(asked: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """class, size and members (the full shingle set) of the classes asked for."""
    def full_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for texts in text_slices(frame["text"]):
                found = shingle_sets(texts)
                yield pd.DataFrame({"class": frame["class"].iloc[done:done + len(texts)],
                                    "size": [len(s) for s in found], "members": [s.view(np.int64) for s in found]})
                done += len(texts)

    keys = asked.join(classes.select("class", "text_key"), "class")
    return documents.select("text", F.xxhash64("text").alias("text_key")).join(keys, "text_key") \
        .groupBy("class").agg(F.first("text").alias("text")) \
        .mapInPandas(full_sets, "class long, size long, members array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets have at least SIMILARITY of their union in common."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            similar = []
            for a, b in zip(frame["set_a"], frame["set_b"], strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(common >= SIMILARITY * (len(a) + len(b) - common))
            yield frame.loc[similar, ["a", "b"]]

    members = sets.select("class", "members")
    return pairs.join(members.toDF("a", "set_a"), "a").join(members.toDF("b", "set_b"), "b") \
        .select("a", "b", "set_a", "set_b").mapInPandas(compare, "a long, b long")


def _open_lists(lists: DataFrame, links: DataFrame) -> DataFrame:
    """Lists whose members are not all joined by `links` yet, with each member's component."""
    joined = lists.join(connected(links), "class", "left").withColumn("component", F.coalesce("component", "class"))
    mixed = joined.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("value")
    return written(joined.join(mixed, "value"), "open-lists")


def _still_apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (a, b) that `links` don't join yet."""
    found = connected(links)
    return pairs.join(found.toDF("a", "component_a"), "a", "left").join(found.toDF("b", "component_b"), "b", "left") \
        .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b")


def _meetings(members: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs (a, b) of a member and another one on the same list that may be similar and lie in different components."""
    others = others.select("value", F.col("class").alias("b"), F.col("size").alias("size_b"),
                           F.col("rest").alias("rest_b"), F.col("component").alias("component_b"))
    possible = F.least("rest", "rest_b") * (1 + SIMILARITY) >= (F.col("size") + F.col("size_b")) * SIMILARITY
    return members.join(others, "value").where(possible & (F.col("component") != F.col("component_b"))) \
        .select(F.col("class").alias("a"), "b")


def _distinct(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _members(documents: DataFrame) -> DataFrame:
    """Every row's doc_id, text_key, n_shingles, component (null without words) and component_id (its smallest doc_id)."""
    rows = written(sketch_documents(documents), "sketches")
    classes = written(rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.min("text_key").alias("text_key"),
        F.first("sketch").alias("members")).withColumn("class", F.monotonically_increasing_id()), "classes")
    lists = written(rare_values(classes, _needed_overlap(F.col("size"))).drop("rarer"), "lists")
    sets = written(_full_sets(lists.select("class").distinct(), classes, documents), "shingle-sets")
    lengths = lists.groupBy("value").agg(F.count("*").alias("length"))
    # A sketch is a sample: its order bounds nothing about full sets, which may share all they have.
    measured = written(lists.withColumn("rest", F.col("size")).join(lengths, "value"), "measured-lists")
    # Lists of about equal length are chosen among by a hash of their value, on which similar classes agree.
    choice = F.struct(F.floor(F.log2("length")), F.xxhash64("value"), "length", "value")
    longest = measured.groupBy("class", "size").agg(F.max(choice).alias("at")).select(
        "class", "size", "at.length", "at.value", F.col("size").alias("rest"), F.col("class").alias("component"))
    draw = F.pmod(F.xxhash64("class"), F.lit(1_000_000)) / 1_000_000
    pairs = _distinct(_meetings(longest, longest.where(draw * F.col("length") < HEADS)))
    links = written(_confirmed(written(_estimated(pairs, classes), "pairs"), sets), "found-links")
    # Whatever is still apart is compared with all of its short lists. Classes that have long lists too are compared among
    # themselves on those that the rarest quarter of their full sets gives, which miss no similar pair.
    members = _open_lists(measured, links)
    short = members.where(F.col("length") <= LONG_LIST)
    crowded = members.where(F.col("length") > LONG_LIST).select("class", "component").distinct()
    exact = written(rare_values(sets.join(crowded, "class"), F.ceil(F.col("size") * SIMILARITY))
                    .join(crowded, "class"), "exact-lists")
    calm, busy = short.join(crowded, "class", "left_anti"), short.join(crowded, "class", "left_semi")
    met = _meetings(calm, calm).where("a < b").union(_meetings(calm, busy))
    crowd = written(_met_in_squares(exact, classes), "crowded-pairs")
    # Near copies make many pairs that join the same components: the likeliest ones spare the others.
    pairs = _estimated(_distinct(met), classes).union(crowd.where("likely").select("a", "b"))
    links = links.union(written(_confirmed(written(pairs.distinct(), "pairs"), sets), "found-links"))
    others = crowd.where("not likely").select("a", "b")
    if not others.isEmpty():
        links = links.union(written(_confirmed(written(_still_apart(others, links), "pairs"), sets), "found-links"))

    of_class = classes.join(connected(links), "class", "left").select(
        "set_key", "doc_id", F.coalesce("component", "class").alias("component"))
    smallest = of_class.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = of_class.join(smallest, "component").select("set_key", "component", "component_id")
    return rows.select("doc_id", "text_key", "n_shingles", "set_key").join(by_set, "set_key", "left").drop("set_key") \
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Every row's doc_id, n_shingles, component_id (smallest doc_id that links lead to) and kept.

    Texts without words link with nothing. Rows without a doc_id take part, but name no component that has ids.
    Repeated rows are exact copies of each other.
    """
    return _members(documents).select("doc_id", "n_shingles", "component_id",
                                      F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of `documents` with one row of each group of near duplicates: that of the smallest doc_id.

    Rows are told apart by doc_id and text, so that different texts under one doc_id all stay. Rows without words stay.
    """
    found = written(_members(documents), "components")
    # A missing doc_id comes last, as no id at all.
    order = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "text_key")
    worded = found.where("n_shingles > 0").select("component", order.alias("row"))
    first = worded.groupBy("component").agg(F.min("row").alias("first"), F.count("*").alias("members"))
    others = worded.join(first.where("members > 1"), "component").where("row <> first").select("row.*").distinct()
    key = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), "_text": F.xxhash64("text")}
    keyed = documents.withColumns(key)
    kept = keyed.join(others.toDF("_id", "_text"), ["_id", "_text"], "left_anti")
    repeated = worded.join(first, "component").where("row = first").groupBy("row").count().where("count > 1")
    if not repeated.isEmpty():
        twice = repeated.select("row.*").toDF("_id", "_text")
        kept = kept.join(twice, ["_id", "_text"], "left_anti").unionByName(
            keyed.join(twice, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]))
    return kept.select(*documents.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every landed document."""
    return near_duplicate_components(read_table(spark, data_dir, "documents").select("doc_id", "text"))
