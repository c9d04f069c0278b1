"""Removing lines that repeat, exactly or nearly, anywhere in the corpus.

Only built-in functions run. Lines and shingles go by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched
from string import whitespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import aliased_exprs, array, named_columns, text
from loanscope.llm.components import with_component
from loanscope.llm.frames import (
    DOCUMENT_KEY,
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    pack_row,
    with_chained_columns,
    num_partitions_for,
    aggregate_by_key,
    unpack_row,
)
from loanscope.llm.linking import ShingleSets, find_similar_components
from loanscope.llm.scratch import ScratchDir, checkpoint_result

_IS_NON_BLANK = f"trim(LEADING {text(whitespace)} FROM line) != ''"

# Shingles are cut from UTF-32, where finding a character does not mean reading all before it.
_LOWER_UTF32_TEMPLATE = "encode(lower({}), 'UTF-32')"

# Updating an aggregate costs far more than hashing a shingle, so one row brings several of them,
# and only updates the bins in which they fall.
_SHINGLES_PER_ROW = 6
_KEY_COLUMNS = [f"key_{n}" for n in range(_SHINGLES_PER_ROW)]

# A shingle's key has this many bits of hash, and its bin above them.
_HASH_BITS = 48

# How many other bins an empty one tries before it settles for the line's least hash.
_DENSIFICATION_ATTEMPTS = 32

# The equal ends of two lines are found in steps of these many shingles.
_END_STEPS = [2**power for power in range(12, 2, -1)]

# Buckets are shuffled and sorted in arrays of about this many.
_BUCKETS_PER_ARRAY = 100_000

# One line in this many is looked at first, to keep crowded buckets out of those arrays.
_LINES_PER_PROBE = 256


@dataclass(frozen=True)
class LineDedupConfig:
    """Lines match if their shingles of ``width`` characters, in lower case, are ``percent`` alike.

    A line shorter than ``width`` is one shingle. Lines are compared if they agree in all ``rows``
    MinHash values of one of the ``bands``. The defaults miss 0.2% of the pairs that are exactly 80%
    alike, and three in a million of those that are 90% alike.
    """

    width: int = 9
    percent: int = 80
    bands: int = 12
    rows: int = 4

    @property
    def bins(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows

    def last_start(self) -> str:
        """Where the last shingle of ``wide`` begins."""
        return f"greatest(length(wide) - {4 * self.width}, 0) + 1"

    def shingle(self, start: str) -> str:
        """The hash of the shingle of ``wide`` that begins at this byte."""
        return f"xxhash64(substring(wide, {start}, {4 * self.width}))"

    def shingles_between(self, wide: str, first: str, last: str) -> str:
        """The shingles of a line in UTF-32 that begin from byte ``first`` to byte ``last``."""
        hashes = f"transform(sequence({first}, {last}, 4), at -> {self.shingle('at')})"
        # A lambda variable is passed by reference, where a column is copied for every shingle.
        return f"transform(array({wide}), wide -> IF({first} > {last}, array(), {hashes}))[0]"

    def shingles(self, line: str) -> str:
        """The shingles of a line, with their repeats."""
        return self.shingles_between(
            _LOWER_UTF32_TEMPLATE.format(line), "1", self.last_start()
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Every ``line`` with a word: its ``document``, its ``position`` there, and its hash."""
    return (
        docs.selectExpr(f"{DOCUMENT_KEY} AS document", "text")
        .selectExpr("document", r"posexplode(split(text, '\n')) AS (position, line)")
        .filter(_IS_NON_BLANK)
        .selectExpr("*", "xxhash64(line) AS node")
    )


def _explode_shingle_keys(distinct: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Replace each ``line`` by rows of its shingles' keys, with a bit for each ``touched`` bin."""
    kept = distinct.drop("line").columns
    starts = (f"least(start + {4 * n}, last_start)" for n in range(_SHINGLES_PER_ROW))
    keys = {
        key: f"({matching.shingle(start)} >>> {64 - _HASH_BITS}) * {matching.bins}"
        for key, start in zip(_KEY_COLUMNS, starts)
    }
    touched = " | ".join(
        f"shiftleft(1L, int({key} >>> {_HASH_BITS}))" for key in _KEY_COLUMNS
    )
    return (
        with_chained_columns(distinct, wide=_LOWER_UTF32_TEMPLATE.format("line"))
        .selectExpr(*kept, "wide", f"{matching.last_start()} AS last_start")
        .selectExpr(
            "*", f"explode(sequence(1, last_start, {4 * _SHINGLES_PER_ROW})) AS start"
        )
        .selectExpr(*kept, "last_start", *aliased_exprs(keys))
        .selectExpr("*", f"{touched} AS touched")
    )


def _filtered_bin_aggregate(aggregate: str, number: int) -> str:
    return f"{aggregate} FILTER (WHERE (touched >>> {number}) & 1 = 1)"


def _compute_bin_minima(distinct: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Replace each ``line`` by the ``minima`` of the hashes in its bins, null where none falls."""
    ceiling = 1 << _HASH_BITS
    kept = distinct.drop("line").columns
    carried = {name: f"first({name})" for name in kept if name != "node"}

    def least_in(number: int) -> str:
        """Cancelling a bin's number leaves only that bin's keys under the ceiling."""
        cancelled = ", ".join(f"{key} ^ {number * ceiling}L" for key in _KEY_COLUMNS)
        return _filtered_bin_aggregate(f"min(least({ceiling}L, {cancelled}))", number)

    lowest = {f"bin_{number}": least_in(number) for number in range(matching.bins)}
    return (
        _explode_shingle_keys(distinct, matching)
        .groupBy("node")
        .agg(*named_columns(**lowest, **carried))
        .select(
            *kept,
            *named_columns(
                minima=array(f"nullif({name}, {ceiling}L)" for name in lowest)
            ),
        )
    )


def _with_bitmaps(distinct: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Each ``node`` with its ``line``, ``last_start`` and ``bitmap`` as one ``content``.

    The bitmap has a word per bin. Each shingle sets the bit that the next bits of its key choose.
    """
    bits = {
        f"{key}_bit": f"shiftleft(1L, int({key} >>> {_HASH_BITS - 6}))"
        for key in _KEY_COLUMNS
    }

    def word(number: int) -> str:
        in_bin = (
            f"IF({key} >>> {_HASH_BITS} = {number}, {key}_bit, 0L)"
            for key in _KEY_COLUMNS
        )
        return _filtered_bin_aggregate(f"bit_or({' | '.join(in_bin)})", number)

    words = {f"word_{number}": word(number) for number in range(matching.bins)}
    return (
        _explode_shingle_keys(distinct, matching)
        .selectExpr("*", *aliased_exprs(bits))
        .groupBy("node")
        .agg(*named_columns(**words, last_start="first(last_start)"))
        .select(
            "node",
            "last_start",
            *named_columns(bitmap=array(f"nvl({name}, 0L)" for name in words)),
        )
        .join(distinct, "node")
        .selectExpr("node", "struct(line, last_start, bitmap) AS content")
    )


def _prefilter_and_shingle_pairs(
    pairs: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    """Shingle the contents ``in_a`` and ``in_b`` of the pairs that can match, and drop the others.

    Every bit in which two bitmaps differ stands for another shingle that only one line has, which
    rules out most pairs that fail. Equal ends of two lines are shingled once, as ``of_both``.
    A pair ``is_sure`` if the bits show so many distinct shingles in those ends that it must match.
    """
    counts = "zip_with(in_a.bitmap, in_b.bitmap, (x, y) -> bit_count(x ^ y))"
    unshared = f"aggregate({counts}, 0, (total, count) -> total + count)"
    shingles = "((0L + in_a.last_start + in_b.last_start) div 4 + 2)"
    may_match = f"{100 + matching.percent}L * {unshared} <= {100 - matching.percent} * {shingles}"
    overhang = 4 * (matching.width - 1)

    def equal_bytes(start: str, taken: str) -> str:
        """Four for each shingle at one end that is found equal. Finding too few does no harm."""
        a, b = (
            f"substring(pair.wide_{side}, {start}, step + {overhang})" for side in "ab"
        )
        fits = f"{taken} + n + step < least(last_a, last_b)"
        further = f"(n, step) -> IF({fits} AND {a} = {b}, n + step, n)"
        found = (
            f"aggregate({array(str(4 * step) for step in _END_STEPS)}, 0, {further})"
        )
        return f"transform(array(struct(wide_a, wide_b)), pair -> {found})[0]"

    def set_bits(side: str) -> str:
        return (
            f"aggregate(in_{side}.bitmap, 0, (total, word) -> total + bit_count(word))"
        )

    middle_a, middle_b = (f"((last_{side} - head - tail + 3) div 4)" for side in "ab")
    common = f"greatest(bits_a - {middle_a}, bits_b - {middle_b})"
    is_sure = (
        f"100 * {common} >= {matching.percent} * ({common} + {middle_a} + {middle_b})"
    )
    between = matching.shingles_between
    ends = between("wide_a", "1", "head"), between(
        "wide_a", "last_a - tail + 4", "last_a"
    )
    return (
        pairs.filter(may_match)
        .selectExpr(
            "a",
            "b",
            *(
                f"{_LOWER_UTF32_TEMPLATE.format(f'in_{side}.line')} AS wide_{side}"
                for side in "ab"
            ),
            *(f"in_{side}.last_start AS last_{side}" for side in "ab"),
            *(f"{set_bits(side)} AS bits_{side}" for side in "ab"),
        )
        .selectExpr("*", f"{equal_bytes('n + 1', '0')} AS head")
        .selectExpr("*", f"{equal_bytes(f'-(n + step + {overhang})', 'head')} AS tail")
        .selectExpr(
            "a",
            "b",
            f"{is_sure} AS is_sure",
            f"concat({', '.join(ends)}) AS of_both",
            f"{between('wide_a', 'head + 1', 'last_a - tail')} AS of_a",
            f"{between('wide_b', 'head + 1', 'last_b - tail')} AS of_b",
        )
    )


def _build_line_shingle_sets(
    distinct: DataFrame, matching: LineDedupConfig, scratch: ScratchDir
) -> ShingleSets:
    """The shingle sets of each distinct ``node`` and ``line``."""
    return ShingleSets(
        scratch.store(_with_bitmaps(distinct, matching)),
        lambda content: matching.shingles(f"{content}.line"),
        lambda pairs: _prefilter_and_shingle_pairs(pairs, matching),
    )


def compute_lsh_buckets(
    lines: DataFrame, matching: LineDedupConfig, **of_copies: str
) -> DataFrame:
    """The ``buckets`` of each distinct ``node`` and ``line``, one per band of its signature.

    The signature needs one hash per shingle: its high bits choose a bin, and each bin keeps its
    least hash. An empty bin borrows from others in an order of its own (Shrivastava, 2017).
    The aggregates in ``of_copies`` are taken over each line's copies, and come along as columns.
    """
    bins = matching.bins
    lenders = ", ".join(
        f"minima[pmod(hash(j, {n}), {bins})]" for n in range(_DENSIFICATION_ATTEMPTS)
    )
    bands = batched((f"signature[{number}]" for number in range(bins)), matching.rows)
    buckets = array(
        f"xxhash64({number}, {', '.join(band)})" for number, band in enumerate(bands)
    )
    distinct = lines.groupBy("node").agg(
        *named_columns(line="first(line)", **of_copies)
    )
    filled = (
        f"transform(minima, (own, j) -> coalesce(own, {lenders}, array_min(minima)))"
    )
    # The search for a value that no bin holds gives null exactly if a bin is empty.
    has_gaps = "array_contains(minima, -1L) IS NULL"
    return with_chained_columns(
        _compute_bin_minima(distinct, matching),
        signature=f"IF({has_gaps}, {filled}, minima)",
    ).select("node", *of_copies, *named_columns(buckets=buckets))


def _find_shared_buckets(
    entries: DataFrame, arrays: int, scratch: ScratchDir
) -> DataFrame:
    """Every ``bucket`` that has several entries, once.

    Nearly all have one, so counting by bucket would shuffle a row for each. They travel in
    ``arrays`` instead, where sorting brings repeats together. A crowded bucket would swell its
    array, but a few of the lines are enough to show that it is shared.
    """
    scouted = entries.filter(f"node % {_LINES_PER_PROBE} = 0").groupBy("bucket").count()
    crowded = scratch.store(scouted.filter("count > 1").select("bucket"))
    return (
        entries.join(broadcast_if_small(crowded), "bucket", "left_anti")
        .groupBy(F.pmod("bucket", F.lit(arrays)))
        .agg(*named_columns(sorted="sort_array(collect_list(bucket))"))
        .selectExpr("sorted", "posexplode(sorted) AS (place, bucket)")
        .filter(
            "bucket = get(sorted, place + 1) AND NOT bucket <=> get(sorted, place - 1)"
        )
        .select("bucket")
        .union(crowded)
    )


def _find_bucket_followers(
    banded: DataFrame, bands: list[str], scratch: ScratchDir
) -> DataFrame:
    """Each ``node`` with every ``bucket`` in which a lesser one is the ``leader``."""
    entries = banded.selectExpr("node", f"explode({array(bands)}) AS bucket")
    arrays = num_partitions_for(banded.count() * len(bands), _BUCKETS_PER_ARRAY)
    shared = scratch.store(_find_shared_buckets(entries, arrays, scratch))
    members = scratch.store(entries.join(broadcast_if_small(shared), "bucket"))
    leaders = aggregate_by_key(members, "bucket", leader="min(node)").hint(
        "shuffle_hash"
    )
    return scratch.store(members.join(leaders, "bucket").filter("node != leader"))


def _cluster_line_occurrences(
    lines: DataFrame, matching: LineDedupConfig, scratch: ScratchDir
) -> DataFrame:
    """The ``document``, ``position`` and ``component`` of each line that may have a match.

    Most lines have no copy and share no bucket. They stay in any case, and get no row here.
    """
    bucketed = compute_lsh_buckets(lines, matching, has_copies="count(*) > 1")
    # Parquet writes and reads a column per band faster than an array.
    bands = {f"band_{number}": f"buckets[{number}]" for number in range(matching.bands)}
    banded = scratch.store(
        bucketed.select("node", "has_copies", *named_columns(**bands))
    )
    # Each line is compared with the leaders of its buckets, which settles all pairs with a leader.
    followers = _find_bucket_followers(banded, list(bands), scratch)
    pairs = followers.selectExpr("node AS a", "leader AS b")
    paired = pairs.selectExpr("explode(array(a, b)) AS node", "true AS is_paired")
    copied = banded.filter("has_copies").selectExpr("node", "false AS is_paired")
    wanted = (
        paired.union(copied)
        .groupBy("node")
        .agg(*named_columns(is_paired="max(is_paired)"))
    )
    places = scratch.store(
        lines.join(broadcast_if_small(scratch.store(wanted)), "node").selectExpr(
            "document", "position", "node", "IF(is_paired, line, NULL) AS line"
        )
    )
    distinct = places.select("node", "line").dropna().dropDuplicates(["node"])
    sets = _build_line_shingle_sets(distinct, matching, scratch)
    components = find_similar_components(
        pairs, followers.drop("leader"), sets, matching.percent, scratch
    )
    return scratch.store(with_component(places.drop("line"), components).drop("node"))


def find_duplicate_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """For each ``document`` that loses lines, their positions from 0 as ``repeats``."""
    with ScratchDir(docs.sparkSession) as scratch:
        places = _cluster_line_occurrences(_explode_lines(docs), matching, scratch)
        place = "struct(document, position)"
        firsts = aggregate_by_key(
            places, "component", first=f"min({place})", size="count(*)"
        )
        return checkpoint_result(
            places.join(firsts.filter("size > 1").hint("shuffle_hash"), "component")
            .filter(f"{place} != first")
            .groupBy("document")
            .agg(F.collect_set("position").alias("repeats"))
        )


def _remove_duplicate_lines(docs: DataFrame, matching: LineDedupConfig) -> DataFrame:
    repeats = find_duplicate_lines(docs, matching)
    # Where few enough lines go, their positions travel to the texts, which are then not shuffled.
    n_removed = repeats.selectExpr("coalesce(sum(size(repeats)), 0)").first()[0]
    repeats = repeats.hint(
        "broadcast" if n_removed <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    kept = (
        "transform(array_except(sequence(0, size(lines) - 1), repeats), i -> lines[i])"
    )
    return (
        pack_row(docs, document=DOCUMENT_KEY)
        .join(repeats, "document", "left")
        .selectExpr("*", r"IF(repeats IS NULL, NULL, split(row.text, '\n')) AS lines")
        .selectExpr(
            "row",
            rf"IF(repeats IS NULL, row.text, array_join({kept}, '\n')) AS text",
            "bigint(coalesce(array_size(repeats), 0)) AS n_removed_lines",
        )
    )


def dedup_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Every row, with repeated lines taken out of ``text`` and counted as ``n_removed_lines``.

    Of all lines that are connected by matches, the first in the document with the smallest id
    stays. Null ids come last. Lines end at line feeds, and those without a word always stay, so a
    null or empty text is unchanged. Rows equal in id and text are one document, and lose no line
    to each other.
    """
    return unpack_row(
        _remove_duplicate_lines(docs, matching), "text", "n_removed_lines"
    )


def drop_duplicate_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Like ``dedup_lines``, in the columns of ``docs`` and without rows that lost every word."""
    cleaned = with_chained_columns(_remove_duplicate_lines(docs, matching), line="text")
    remaining = cleaned.filter(f"n_removed_lines = 0 OR {_IS_NON_BLANK}")
    return unpack_row(
        remaining.select(F.col("row").withField("text", F.col("line")).alias("row"))
    )
