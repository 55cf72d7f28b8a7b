"""Near-duplicate classes by an exact set-similarity self-join on word shingles.

A text is the set of its distinct runs of five words. Two texts are linked
when their sets overlap in at least 75 % of their union; linked texts form a
class. The join is exact and follows the set-relation approach:

* Equal sets are one set. The rest go to an inverted index under their rarest
  shingles only: two linked sets must meet there. A posting carries the set's
  size and the shingle's position, so postings that can no longer reach the
  needed overlap are skipped without looking at the sets.
* Each index list has a leader. Every other set in the list is compared with
  it once, which settles large groups of near copies with one comparison a
  member instead of one for each pair.
* Long lists whose sets are still in different classes get further leaders, picked
  by hash, which join groups of copies that are unlike their first leader.
* Two other sets of a list need an answer only while they are in different
  classes. They meet in the first list they share, not in every one, and only
  if their sketches do not show that they differ in too many shingles. Their
  overlap is bounded from the two overlaps with the leader; sets are compared
  in full only where these bounds leave it open.

Shingles that many texts share rank last, so they rarely enter the index;
lists that stay long are cut into salted parts whose leaders are compared in
turn. No list is gathered in one task and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm import words as W
from cargolens.llm.scratch import ROW, Scratch, bounded_side, components, keep_rows, most_frequent, with_row_keys

WORD = W.byte_set((0x20, 0x20), (0x09, 0x0D))
#: Shingles seen at least so often rank behind rarer ones; the most frequent COMMON_LIMIT of them are told to every task.
COMMON_FROM, COMMON_LIMIT = 6, 1 << 19
#: Longest part of an index list that stays together.
LIST_PART = 2000
#: A set's sketch has a bit for each hash value modulo SKETCH_BITS, set if an odd number of shingles has it.
SKETCH_BITS = 1024
#: Further leaders that a group of copies meets before its sets are compared with each other.
MORE_LEADERS = 8
#: Lists of fewer sets need no further leader.
LONG_LIST = 32
#: So many index lists before the current one are looked at to see whether two sets have met already.
LISTS_BACK = 8
#: Size of the bitmap that spares texts without a candidate partner.
BITMAP = 1 << 25
PROFILE = ["id", "n", "key_a", "key_b", "sketch"]


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: (row, hash) sorted by row and hash, and each row's first index."""
    row, code = W.shingles(W.scan(batch.column("text"), WORD), size)
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    row, code = row[new], code[new]
    return row, code, np.searchsorted(row, np.arange(batch.num_rows + 1))


def _lists(code: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(code.view(np.int64)))


def _sketches(row: np.ndarray, code: np.ndarray, rows: int) -> pa.ListArray:
    """Sketch of each row's set. Two sets differ in at least as many shingles as their sketches in bits."""
    words = SKETCH_BITS // 64
    place = W.mix(code ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(SKETCH_BITS)
    bits = np.zeros(rows * words, np.uint64)
    np.bitwise_xor.at(bits, row * words + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return _lists(bits, np.arange(0, rows * words + 1, words))


def _profile(size: int):
    """Rows ``(id, n, key_a, key_b, sketch)``; rows without id are ``n`` sightings of the shingle ``key_a``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for part in W.slices(batch, "text"):
                row, code, first = _sets(part, size)
                total = np.concatenate([[0], np.cumsum(W.mix(code))]).astype(np.uint64)
                again = np.concatenate([[0], np.cumsum(W.mix(code ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]).astype(np.uint64)
                keys = [(t[first[1:]] - t[first[:-1]]).view(np.int64) for t in (total, again)]
                _, once = np.unique(keys[0], return_index=True)  # copies in a slice count once
                seen.extend(code[first[i] : first[i + 1]] for i in once)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(first)), *map(pa.array, keys), _sketches(row, code, part.num_rows)], PROFILE)
            token, count = np.unique(np.concatenate(seen), return_counts=True) if seen else (np.empty(0, np.uint64), np.empty(0, np.int64))
            token, count = token[count > 1], count[count > 1]
            none = pa.nulls(len(token), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(count), pa.array(token.view(np.int64)), none, pa.nulls(len(token), pa.list_(pa.int64()))], PROFILE)

    return run


def _prefixes(size: int, percent: int, common):
    """Rows ``(id, n, tokens, parts)``: the rarest shingles of each set that a linked set must share, and into how many parts each list is cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = common.value
        for batch in batches:
            for part in W.slices(batch, "text"):
                row, code, first = _sets(part, size)
                at = np.minimum(np.searchsorted(known, code), len(known) - 1)
                count = np.where(known[at] == code, counts[at], 0)
                order = np.lexsort((code, np.ceil(np.log2(count + 1)), row))
                n = np.diff(first)
                keep = n - (percent * n + 99) // 100 + 1
                keep[n == 0] = 0
                inside = np.arange(len(row)) - first[:-1][row] < keep[row]
                order = order[inside]
                ends = np.concatenate([[0], np.cumsum(keep)])
                parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(1 + count[order] // LIST_PART, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n), _lists(code[order], ends), parts], ["id", "n", "tokens", "parts"])

    return run


def _wanted_sets(size: int, bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = bitmap.value
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column("slot").to_numpy()]))
            for part in W.slices(batch, "text"):
                _, code, first = _sets(part, size)
                yield pa.RecordBatch.from_arrays([part.column("id"), _lists(code, first)], ["id", "codes"])

    return run


def _overlaps(scratch: Scratch, docs: DataFrame, pairs: DataFrame, size: int, name: str) -> DataFrame:
    """``pairs(a, b)`` with the size of their common set as ``common``."""
    slot = F.pmod(F.xxhash64("id"), F.lit(BITMAP))
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    cells = ids.select(slot.alias("s")).select((F.col("s") / 32).cast("int").alias("cell"), (F.col("s") % 32).cast("int").alias("bit"))
    cells = cells.groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow().to_pandas()
    wanted = np.zeros((BITMAP // 32, 32), bool)
    wanted[cells["cell"]] = (cells["bits"].to_numpy(np.int64)[:, None] >> np.arange(32)) & 1
    bitmap = scratch.spark.sparkContext.broadcast(wanted.ravel())
    sets = docs.select("id", "text", slot.alias("slot")).mapInArrow(_wanted_sets(size, bitmap), "id long, codes array<long>")
    # A set goes straight to where its pairs are compared.
    sides = pairs.select(F.col("a").alias("id"), "a", "b", F.lit(True).alias("is_a")).union(pairs.select("b", "a", "b", F.lit(False)))
    met = sets.join(bounded_side(sides), "id").groupBy("a", "b")
    met = met.agg(F.first(F.when(F.col("is_a"), F.col("codes")), True).alias("x"), F.first(F.when(~F.col("is_a"), F.col("codes")), True).alias("y"))
    return scratch.save(met.select("a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("common")), name)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    where nothing links to it. Null and blank texts have no shingles and link
    with nothing, also not with each other. A text of fewer words is one
    shingle. Rows with a null id come back with a null class. Rows that share
    an id are versions of one document and are in one class. Other columns
    are ignored, whatever their names.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profile = scratch.save(docs.mapInArrow(_profile(words), "id long, n long, key_a long, key_b long, sketch array<long>"), "profile")
    sets = profile.where("key_b is not null")

    frequent = profile.where("key_b is null").groupBy("key_a").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_FROM)
    frequent = most_frequent(scratch.save(frequent, "frequent"), COMMON_LIMIT).toArrow().to_pandas()
    token, count = frequent["key_a"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    order = np.argsort(token)
    common = spark.sparkContext.broadcast((np.append(token[order], np.uint64(2**64 - 1)), np.append(count[order], 0)))

    classes = sets.where("n > 0 and id is not null").groupBy("key_a", "key_b", "n").agg(F.min("id").alias("set_id"), F.first("sketch").alias("sketch"))
    distinct_sets = scratch.save(classes.select(F.col("set_id").alias("id"), "sketch"), "distinct-sets")
    indexed = docs.where("id is not null").mapInArrow(_prefixes(words, percent, common), "id long, n long, tokens array<long>, parts array<int>")
    indexed = indexed.join(bounded_side(distinct_sets.select("id")), "id", "left_semi")
    postings = indexed.select("id", "n", F.posexplode(F.arrays_zip("tokens", "parts")).alias("pos", "entry"))
    postings = postings.select(
        F.col("entry.tokens").alias("token"),
        F.when(F.col("entry.parts") > 1, F.pmod(F.hash("id"), F.col("entry.parts")) + 1).otherwise(0).alias("part"),
        "id",
        (F.shiftleft("n", 32) + F.col("pos")).alias("place"),
    )
    # The leader of a list part is its smallest id. Lists of one set answer nothing.
    of_list = Window.partitionBy("token", "part")
    lists = postings.withColumn("lead", F.min(F.struct("id", "place")).over(of_list)).withColumn("last", F.max("id").over(of_list))
    lists = scratch.save(lists.where("part > 0 or lead.id <> last"), "lists")

    def posting(at, place):
        return F.struct(at.alias("id"), F.shiftright(place, 32).alias("n"), place.bitwiseAND((1 << 32) - 1).alias("pos"))

    lists = lists.select("token", "part", posting(F.col("id"), F.col("place")).alias("s"), posting(F.col("lead.id"), F.col("lead.place")).alias("lead"))

    def needed(x, y):
        return F.ceil((x + y) * percent / F.lit(100.0 + percent) - 1e-9)

    def reachable(x: str, y: str):
        """A pair's first common shingle leaves room for the needed overlap."""
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        return F.least(n - F.col(f"{x}.pos"), m - F.col(f"{y}.pos")) >= needed(n, m)

    def ordered(x: str, y: str):
        low, high = F.when(F.col(f"{x}.id") < F.col(f"{y}.id"), F.col(x)).otherwise(F.col(y)), F.when(F.col(f"{x}.id") < F.col(f"{y}.id"), F.col(y)).otherwise(F.col(x))
        return [low["id"].alias("a"), high["id"].alias("b"), low["n"].alias("n_a"), high["n"].alias("n_b")]

    def enough(shared):
        """Sets that share so few indexed shingles cannot reach the needed overlap with all others."""
        rest = F.greatest(F.ceil(F.col("n_a") * percent / 100.0 - 1e-9), F.ceil(F.col("n_b") * percent / 100.0 - 1e-9))
        need = needed(F.col("n_a"), F.col("n_b"))
        return (F.least("n_a", "n_b") >= need) & (F.col(shared) > need - rest)

    led = lists.where("s.id <> lead.id").select(*ordered("s", "lead"), reachable("s", "lead").alias("reachable"))
    leaders = lists.where("part > 0").select("token", "lead").distinct()
    first = leaders.groupBy("token").agg(F.min("lead").alias("top"))
    led = led.union(leaders.join(first, "token").where("lead.id <> top.id").select(*ordered("lead", "top"), reachable("lead", "top").alias("reachable")))
    led = led.groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("shared"), F.max("reachable").alias("reachable"))
    led = led.where("reachable").where(enough("shared"))
    led = scratch.save(led, "led")
    answers = _overlaps(scratch, docs, led.select("a", "b"), words, "led-common").join(led, ["a", "b"])
    answers = scratch.save(answers.withColumn("linked", F.col("common") >= needed(F.col("n_a"), F.col("n_b"))), "answers")
    links = answers.where("linked").select("a", "b")
    known = scratch.save(components(scratch, links, "first"), "known")

    def open_lists(known: DataFrame, length: int = 2) -> DataFrame:
        """Members of the lists of at least ``length`` sets that are still in different classes, with their ``class``."""
        of_class = known.select(F.col("node").alias("id"), "component")
        members = lists.join(bounded_side(of_class), F.col("s.id") == F.col("id"), "left").drop("id")
        members = members.withColumn("class", F.coalesce("component", "s.id")).drop("component")
        still = members.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("length")).where("low <> high").where(F.col("length") >= length)
        return members.join(still.select("token"), "token")

    def near_enough(x: str, y: str, sketch_x: str, sketch_y: str):
        """The sketches leave room for the needed overlap."""
        apart = sum(F.bit_count(F.col(sketch_x)[i].bitwiseXOR(F.col(sketch_y)[i])) for i in range(SKETCH_BITS // 64))
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        return apart <= n + m - 2 * needed(n, m)

    sketched = open_lists(known, LONG_LIST).join(distinct_sets, F.col("s.id") == F.col("id")).drop("id")
    sketched = scratch.save(sketched, "sketched")
    turn = F.xxhash64("s.id", F.pmod("token", F.lit(MORE_LEADERS)))
    leaders = sketched.groupBy("token").agg(F.min_by(F.struct("s", "class", "sketch"), turn).alias("l"))
    leaders = leaders.select("token", F.col("l.s").alias("next"), F.col("l.class").alias("next_class"), F.col("l.sketch").alias("next_sketch"))
    led = sketched.join(leaders, "token").where("class <> next_class").where(near_enough("s", "next", "sketch", "next_sketch"))
    led = scratch.save(led.select(*ordered("s", "next")).distinct(), "led-again")
    compared = _overlaps(scratch, docs, led.select("a", "b"), words, "led-again-common").join(led, ["a", "b"])
    links = compared.where(F.col("common") >= needed(F.col("n_a"), F.col("n_b"))).select("a", "b")
    known = scratch.save(components(scratch, known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links), "second"), "known-again")

    before = Window.partitionBy("s.id").orderBy("s.pos", "token").rowsBetween(-LISTS_BACK, -1)
    member = open_lists(known).withColumn("before", F.collect_list("token").over(before))
    member = scratch.save(member.join(distinct_sets, F.col("s.id") == F.col("id")).drop("id"), "open")
    x = member.select("token", F.col("s").alias("x"), F.col("lead.id").alias("lead"), F.col("class").alias("class_x"), F.col("before").alias("before_x"), F.col("sketch").alias("sketch_x"))
    y = member.select("token", F.col("s").alias("y"), F.col("lead.id").alias("lead_y"), F.col("class").alias("class_y"), F.col("before").alias("before_y"), F.col("sketch").alias("sketch_y"))
    # In the first list that two linked sets share, all of these hold.
    rest = x.join(y, "token").where("class_x <> class_y and x.id < y.id").where(reachable("x", "y"))
    rest = rest.where(near_enough("x", "y", "sketch_x", "sketch_y")).where(~F.arrays_overlap("before_x", "before_y"))
    rest = rest.select(*ordered("x", "y"), F.when(F.col("lead") == F.col("lead_y"), F.col("lead")).alias("lead"))
    rest = rest.groupBy("a", "b", "n_a", "n_b").agg(F.min("lead").alias("lead"))
    rest = rest.join(answers.select("a", "b"), ["a", "b"], "left_anti")
    # What the leader has in common with both bounds what they have in common with each other.
    with_lead = answers.select(F.col("a").alias("lead"), F.col("b").alias("other"), "common", F.col("n_a").alias("n_lead"))
    rest = rest.join(with_lead.select("lead", F.col("other").alias("a"), F.col("common").alias("c_a"), "n_lead"), ["lead", "a"], "left")
    rest = rest.join(with_lead.select("lead", F.col("other").alias("b"), F.col("common").alias("c_b")), ["lead", "b"], "left")
    need = needed(F.col("n_a"), F.col("n_b"))
    at_least = F.col("c_a") + F.col("c_b") - F.col("n_lead")
    at_most = F.least("c_a", "c_b") + F.least(F.col("n_a") - F.col("c_a"), F.col("n_b") - F.col("c_b"))
    verdict = F.when(at_least >= need, True).when(at_most < need, False)
    rest = scratch.save(rest.select("a", "b", "n_a", "n_b", verdict.alias("linked")), "rest")
    unclear = rest.where("linked is null")
    compared = _overlaps(scratch, docs, unclear.select("a", "b"), words, "rest-common").join(unclear, ["a", "b"]).where(F.col("common") >= need)
    more = rest.where("linked").select("a", "b").union(compared.select("a", "b"))
    final = scratch.save(components(scratch, known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more), "all"), "classes")

    of_set = classes.join(final.withColumnRenamed("node", "set_id"), "set_id", "left")
    of_set = of_set.select("key_a", "key_b", "n", F.coalesce("component", "set_id").alias("class"))
    out = sets.join(of_set, ["key_a", "key_b", "n"], "left")
    scratch.drop("lists", "led", "led-common", "sketched", "led-again", "led-again-common", "open", "rest", "rest-common")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("class", "id")).alias("component_id"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class one row with the smallest id stays, one without an id only where all lack it."""
    scratch = Scratch(docs.sparkSession, "one-per-class")
    docs = with_row_keys(scratch, docs)
    classes = near_duplicates(docs, ROW).join(docs.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    return keep_rows(docs, scratch.save(classes.groupBy("component_id").agg(first[ROW].alias(ROW)), "first"))
