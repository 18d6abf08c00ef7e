"""Remove lines that repeat, or nearly repeat, an earlier line. No Python runs in its tasks.

This is a segment-partition edit join (Pass-Join; Li et al. 2011). A line is indexed under its
length and each of ``max_edits + 1`` segments. So few edits leave one segment whole and near its
place, so a line finds every similar line that is not longer by probing a few of its own substrings.

The join first runs on hashes alone. Only lines that met another are then fetched and compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from heatwire.llm.corpus import (
    DOCUMENT_KEY,
    Stage,
    shuffle_hash_join,
    key_columns,
    to_keyed_rows,
    staging,
    text_or_empty,
)
from heatwire.llm.edit_distance import bounded_edit_distance
from heatwire.storage import materialize


@dataclass(frozen=True)
class LineMatchConfig:
    """Two lines match when they are equal, or at most ``max_edits`` apart and both ``min_length`` or longer.

    A segment that more than ``crowd`` distinct lines meet under is subdivided. That affects cost only.
    """

    max_edits: int = 2
    min_length: int = 20
    crowd: int = 64

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_length:
            raise ValueError(
                "min_length must exceed max_edits, which must not be negative"
            )


def dedup_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove every line that matches an earlier one, in its own document or in any before it.

    Gives one row per input row: ``doc_id``, ``n_lines``, ``n_exact`` (lines removed as copies),
    ``n_near`` (removed as similar), the remaining ``text``, and the input row as ``document``.
    Lines end at line feeds and are judged on the input, so a removed line still displaces later ones.

    Blank lines always stay, and lines of any length are compared whole. A null text is one blank
    line. Null ids come last. Rows equal in id and text are one document and get the same result.
    Further columns appear only in ``document``, and an empty table gives no rows.
    """
    joined = shuffle_hash_join(
        to_keyed_rows(documents),
        _find_lines_to_remove(documents, matching),
        DOCUMENT_KEY,
        "left",
    )
    split = joined.select(
        "document",
        F.split(text_or_empty("document.text"), "\n").alias("lines"),
        coalesce("cuts", array()).alias("cuts"),
        coalesce("n_near", lit(0)).alias("n_near"),
    )
    return split.select(
        "document.doc_id",
        size("lines").cast("long").alias("n_lines"),
        (size("cuts") - col("n_near")).alias("n_exact"),
        "n_near",
        array_join(_remove_lines_at(col("lines"), col("cuts")), "\n").alias("text"),
        "document",
    )


def find_similar_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Every match between two different lines, once: ``line``, ``earlier_line`` and their ``distance``."""
    with staging(documents.sparkSession) as stage:
        entries = _build_blocking_entries(
            stage(
                _deduplicate_candidates(
                    _find_candidate_lines(documents, matching, stage)
                )
            ),
            matching,
            stage,
        )
        pairs = materialize(
            _meet(entries, matching, "inner").select("line", "earlier_line").distinct()
        )
    distance = bounded_edit_distance(
        col("line"), col("earlier_line"), matching.max_edits
    )
    return pairs.withColumn("distance", distance)


def _find_lines_to_remove(documents: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """For each document that loses lines: their numbers as ``cuts``, and how many go as merely similar."""
    with staging(documents.sparkSession) as stage:
        suspects = _find_candidate_lines(documents, matching, stage)
        distinct = stage(_deduplicate_candidates(suspects))
        similar = stage(
            _meet(
                _build_blocking_entries(distinct, matching, stage),
                matching,
                "left_semi",
            )
            .select("first")
            .distinct()
        )
        copies = suspects.join(
            distinct.select(col("first").alias("place")), "place", "left_anti"
        )
        removed = copies.select("place.*", lit(0).alias("near")).union(
            similar.select("first.*", lit(1))
        )
        cuts = sort_array(collect_set("line_no")).alias("cuts")
        return materialize(
            removed.groupBy(DOCUMENT_KEY).agg(cuts, F.sum("near").alias("n_near"))
        )


def _find_candidate_lines(
    documents: DataFrame, matching: LineMatchConfig, stage: Stage
) -> DataFrame:
    """Occurrences of lines that share a key with any other. ``keys`` are those shared with a different line."""
    keyed = documents.select(
        *key_columns(), F.split(text_or_empty(), "\n").alias("lines")
    )
    split = keyed.select(
        *DOCUMENT_KEY, posexplode_outer("lines").alias("line_no", "line")
    )
    lines = split.where(btrim("line", lit(" \t\r\v\f")) != "").select(
        "line",
        xxhash64("line").alias("hash"),
        F.length("line").alias("length"),
        *DOCUMENT_KEY,
        "line_no",
    )
    index = lines.select(explode(_index_keys(matching)).alias("key"), "hash").groupBy(
        "key"
    )
    index = index.agg(
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
        F.count("*").alias("n"),
    )
    other_line = (col("hash") != col("lowest")) | (col("hash") != col("highest"))
    met = (
        _generate_probe_keys(lines, matching)
        .join(index, "key")
        .where(other_line | (col("n") > 1))
    )
    # Lines probe their own keys, so only a line that is alone under its key has to be told of a hit.
    both = explode(array_distinct(array("hash", "lowest"))).alias("hash")
    hits = met.select(both, when(other_line, col("key")).alias("key")).distinct()
    wanted = stage(hits.groupBy("hash").agg(collect_list("key").alias("keys")))
    return stage(
        shuffle_hash_join(lines, wanted, "hash").select(
            "line", "keys", struct(*DOCUMENT_KEY, "line_no").alias("place")
        )
    )


def _deduplicate_candidates(suspects: DataFrame) -> DataFrame:
    return suspects.groupBy("line").agg(
        F.min("place").alias("first"), F.first("keys").alias("keys")
    )


def _build_blocking_entries(
    distinct: DataFrame, matching: LineMatchConfig, stage: Stage
) -> DataFrame:
    """A row for each line and key under which it must be compared, with crowded keys subdivided."""
    keyed = distinct.select(
        "line", "first", F.length("line").alias("length"), explode("keys").alias("key")
    )
    is_indexed = array_contains(_index_keys(matching), col("key"))
    entries = stage(
        keyed.select(
            "key", is_indexed.alias("indexed"), "first", "line", expr("0L AS parity")
        )
    )
    crowded = stage(entries.groupBy("key").count().where(col("count") > matching.crowd))
    if crowded.isEmpty():
        return entries
    divided = _split_hot_keys(
        stage(entries.join(crowded, "key", "left_semi")), matching, stage
    )
    return stage(entries.join(crowded, "key", "left_anti").union(divided))


def _split_hot_keys(
    entries: DataFrame, matching: LineMatchConfig, stage: Stage
) -> DataFrame:
    """Give entries finer keys, in whichever of two ways leaves their key fewer pairs. Neither loses a match."""
    indexed = entries.where("indexed")
    models = stage(indexed.groupBy("key").agg(F.min("line").alias("model")))
    edges = stage(_compute_segment_boundaries(indexed.join(models, "key"), matching))
    parts = concat(_segment_subkeys(matching), _char_class_subkeys(matching))
    marked = entries.join(edges, "key").withColumn("parity", _bigram_parity())
    options = stage(marked.select("key", "first", "line", "parity", inline(parts)))
    pairs = options.groupBy("key", "way", "part").agg(
        (F.count("*") * count_if("indexed").cast("double")).alias("n")
    )
    costs = pairs.groupBy("key", "way").agg(F.sum("n").alias("n"))
    chosen = options.join(
        stage(costs.groupBy("key").agg(min_by("way", "n").alias("way"))), ["key", "way"]
    )
    return chosen.select(
        xxhash64("key", "part").alias("key"), "indexed", "first", "line", "parity"
    )


def _meet(entries: DataFrame, matching: LineMatchConfig, how: str) -> DataFrame:
    """Join each entry to earlier lines that match it. A semi join stops at the first and emits no pairs."""
    earlier = entries.toDF(*(f"earlier_{name}" for name in entries.columns))
    close = (
        bounded_edit_distance(col("line"), col("earlier_line"), matching.max_edits)
        <= matching.max_edits
    )
    candidate = (col("indexed") | col("earlier_indexed")) & (
        col("earlier_first") < col("first")
    )
    candidate &= expr("bit_count(parity ^ earlier_parity)") <= 4 * matching.max_edits
    # Shuffling by key spreads the comparisons, which a broadcast would leave to the few tasks of a small scan.
    return entries.join(
        earlier.hint("merge"),
        (col("key") == col("earlier_key")) & candidate & close,
        how,
    )


def _index_keys(matching: LineMatchConfig) -> Column:
    segments = [
        _key(matching, lit(segment)) for segment in range(matching.max_edits + 1)
    ]
    return when(col("length") >= matching.min_length, array(*segments)).otherwise(
        array(xxhash64("line"))
    )


def _generate_probe_keys(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """A line's ``hash`` with the ``key`` of each substring that may be a segment of a line up to ``max_edits`` shorter.

    Some whole segment has no more edits before it than there are segments before it, and likewise
    after it. That limits how far it can have shifted from either end. A short line has one key,
    which only its copies share.
    """
    edits = matching.max_edits
    is_long = col("length") >= matching.min_length
    places = [
        struct(
            lit(segment).alias("segment"),
            lit(shorter).alias("shorter"),
            lit(shift).alias("shift"),
        )
        for shorter in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - shorter) <= edits - segment
    ]
    # One expression over a row per place, unlike one expression per place, keeps the generated code small.
    placed = lines.select(
        "*", inline(when(is_long, array(*places)).otherwise(array(places[0])))
    )
    key = _key(matching, col("segment"), col("shorter"), col("shift"))
    return placed.select(when(is_long, key).otherwise(col("hash")).alias("key"), "hash")


def _key(
    matching: LineMatchConfig,
    segment: Column,
    shorter: Column | int = 0,
    shift: Column | int = 0,
) -> Column:
    """The hash of (length, segment number, substring) for a line that is ``shorter``, read ``shift`` places on."""
    length = col("length").cast("long") - shorter
    start, end = (
        (length * edge / (matching.max_edits + 1)).cast("int")
        for edge in (segment, segment + 1)
    )
    return xxhash64(length, segment, _substring_bytes(start + shift + 1, end - start))


def _substring_bytes(first: Column, count: Column) -> Column:
    """The bytes of a substring of ``line``. An ASCII line is cut by bytes, which spares walking its characters."""
    by_bytes, by_characters = (
        substr(col("line").cast(kind), first, count) for kind in ("binary", "string")
    )
    return when(octet_length("line") == col("length"), by_bytes).otherwise(
        by_characters.cast("binary")
    )


def _compute_segment_boundaries(
    lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Per key, the ``edges`` of segments that share out the places where its lines differ from their ``model``."""
    segments = matching.max_edits + 1
    differs = zip_with(
        F.split("line", ""), F.split("model", ""), lambda own, other: own != other
    )
    places = array_compact(
        transform(differs, lambda is_different, place: when(is_different, place))
    )
    varied = lines.select(
        struct("key", F.length("model").alias("length")).alias("crowd"),
        places.alias("places"),
    )
    usual = [
        expr(f"median(get(places, int(size(places) * {n} / {segments})))")
        for n in range(1, segments)
    ]
    inner = [coalesce(place.cast("int"), lit(0)) for place in usual]
    edges = varied.groupBy("crowd").agg(
        array(lit(0), *inner, "crowd.length").alias("edges")
    )
    return edges.select("crowd.key", "edges")


def _segment_subkeys(matching: LineMatchConfig) -> Column:
    """Index and probe keys for the segments between ``edges``. They part lines that fill in one template."""
    edges, edits = col("edges"), matching.max_edits
    longer = F.length("line") - edges[edits + 1]

    def part(segment: int, shift: int) -> Column:
        text = substr(
            "line", edges[segment] + shift + 1, edges[segment + 1] - edges[segment]
        )
        option = _make_subkey_struct(
            "segments", xxhash64(lit(segment), text), col("indexed") & lit(shift == 0)
        )
        return when(F.abs(shift - longer) <= edits - segment, option)

    return array_compact(
        array(*(part(n, shift) for n in range(edits + 1) for shift in range(-n, n + 1)))
    )


def _char_class_subkeys(matching: LineMatchConfig) -> Column:
    """Keys for what is left of a line in each of ``2 * max_edits + 1`` classes of characters.

    An edit touches at most two classes, so matching lines agree in one. Unlike a segment, a class
    spans the whole line, which parts lines that were each reworded in another place.
    """
    classes = 2 * matching.max_edits + 1

    def part(number: int) -> Column:
        members = F.filter(
            F.split("line", ""),
            lambda character: F.ascii(character) % classes == number,
        )
        return _make_subkey_struct(
            "alphabet", xxhash64(lit(number), members), col("indexed")
        )

    return array(*map(part, range(classes)))


def _bigram_parity() -> Column:
    """A word in which each pair of neighbouring characters flips a bit, so that an edit changes at most four.

    It rules out most pairs of a crowd in one operation. Other keys have too few pairs to repay computing it.
    """
    characters = F.split("line", "")
    bits = zip_with(
        characters,
        F.slice(characters, 2, F.length("line")),
        lambda one, other: F.hash(one, other),
    )
    flips = transform(bits, lambda bit: call_function("shiftleft", expr("1L"), bit))
    return aggregate(flips, expr("0L"), lambda word, flip: word.bitwiseXOR(flip))


def _make_subkey_struct(way: str, part: Column, indexed: Column) -> Column:
    return struct(lit(way).alias("way"), part.alias("part"), indexed.alias("indexed"))


def _remove_lines_at(lines: Column, cuts: Column) -> Column:
    """``lines`` less the sorted places in ``cuts``."""

    def lines_before(cut: Column, number: Column) -> Column:
        first = coalesce(get(cuts, number - 1) + 1, lit(0))
        kept = transform(sequence(first, cut - 1), lambda place: lines[place])
        return when(first < cut, kept).otherwise(array())

    return flatten(transform(array_append(cuts, size(lines)), lines_before))
