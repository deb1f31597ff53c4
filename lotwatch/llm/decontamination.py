"""Finding benchmark text in documents with a prefix-filtered set join.

Every window of a benchmark item is a set of word shingles, ordered by their rarity in the corpus.
A document can contain a share t of a set of n only if it has one of the first n - ceil(t n) + 1.
For exact containment that prefix is the rarest shingle alone, so the join is on tokens that few
documents have. Length and positional bounds then leave one place for the window, where its words
are compared.

Texts are scanned twice, to count shingles and to probe, and never shuffled. The scans let through
only shingles that pass a Bloom filter of bounded size. The benchmark itself may be of any size:
where it is too large to broadcast, a passage that many documents quote is salted over all tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    when,
)

from lotwatch.llm.batches import Columns, flat_map_texts
from lotwatch.llm.rows import document_key
from lotwatch.llm.words import ALPHANUMERIC, Words, split_words
from lotwatch.operators.frames import unique_column_name
from lotwatch.operators.skew import salted_join
from lotwatch.session import materialize, materialize_and_count

# A Bloom filter has at most 2 ** 22 cells of 64 bits, 32 MiB. A fuller one lets more probes reach
# the join and changes no result. A token sets the bits named by its six bits at these shifts.
_MAX_CELL_BITS = 22
_BIT_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class ContaminationRule:
    """What counts as benchmark text. Words are runs of letters and digits, A-Z in lower case."""

    window: int = 13
    """This many consecutive words of an item are a window. A shorter item is one window."""
    share: Fraction = Fraction(1, 20)
    """A document is contaminated from this share of words within windows on."""
    shingle: int = 3
    """Words per token of the join. It affects only speed."""

    def __post_init__(self) -> None:
        if not 1 <= self.shingle <= self.window:
            raise ValueError("a shingle must have from one word to as many as a window")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """One row per row of ``docs`` on what it shares with the ``benchmark`` (item_id, text).

    Beside ``doc_id`` and its key ``doc`` stand ``n_words``, the ``spans`` of word positions at
    which a window occurs, the ``n_hit`` words within them, the sorted ``item_ids`` of those windows
    as strings, and ``contaminated``.

    Null and empty texts have no words, and texts of any length are read whole. An item without an
    id hits words but is not listed. Repeated items count once. Repeated documents, and those
    without an id, are each judged by their own text. Without items nothing is contaminated.
    """
    windows = materialize(
        flat_map_texts(
            benchmark,
            col("item_id").cast("string"),
            partial(_generate_windows, rule),
            "window string, length int, tokens array<long>",
        )
    )
    widths = [
        row[0] for row in windows.select(_shingle_width(rule)).distinct().collect()
    ]
    prefixes, n_prefixes = materialize_and_count(
        _select_rarest_tokens(docs, windows, widths)
    )
    probes = materialize(
        flat_map_texts(
            docs,
            document_key().alias("doc"),
            partial(
                _generate_probes,
                rule,
                widths,
                _build_bloom_filter(prefixes, n_prefixes),
            ),
            "n_words long, token long, position long, context_start long, context string",
        )
    )
    items = windows.select("window", "item_id").distinct()
    found = (
        salted_join(materialize(_occurrences(probes, prefixes)), items, ["window"])
        .groupBy("doc")
        .agg(
            sort_array(collect_set("span")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit, share = col("n_hit"), rule.share
    enough = n_hit * share.denominator >= col("n_words") * share.numerator
    return (
        probes.filter(col("token").isNull())
        .select("doc", "n_words")
        .join(found, "doc", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .withColumn("n_hit", _count_covered_positions(col("spans")))
        .select("doc.doc_id", "*", ((n_hit > 0) & enough).alias("contaminated"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``find_contamination`` does not call contaminated."""
    key = unique_column_name(docs, "doc")
    contaminated = find_contamination(docs, benchmark, rule).filter("contaminated")
    # Stored, their size is known, and where they are few the texts are not shuffled.
    keys = materialize(contaminated.select(col("doc").alias(key)))
    return docs.join(keys, document_key() == col(key), "left_anti")


def _shingle_width(rule: ContaminationRule) -> Column:
    """The words per shingle of a window, fewer for a very short item."""
    return least("length", lit(rule.shingle))


def _select_rarest_tokens(
    docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Each distinct window with the ``token`` and ``offset`` of its rarest shingle."""
    tokens = windows.select(
        "window", "length", posexplode("tokens").alias("offset", "token")
    )
    count = partial(
        _count_shingle_tokens, widths, _build_bloom_filter(tokens, windows.count())
    )
    frequencies = (
        flat_map_texts(
            docs, lit(0).cast("long").alias("token"), count, "frequency long"
        )
        .groupBy("token")
        .agg(F.sum("frequency").alias("frequency"))
    )
    by_rarity = struct(coalesce("frequency", lit(0)), "token", "offset")
    return (
        tokens.join(frequencies, "token", "left")
        .groupBy("window", "length")
        .agg(F.min(by_rarity).alias("rarest"))
        .select("window", "length", "rarest.token", "rarest.offset")
    )


def _occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Each ``span`` of a ``doc`` that holds a ``window`` word for word."""
    start = col("position") - col("offset")
    length = col("length")
    long_enough = col("n_words") >= length
    in_place = (start >= col("context_start")) & (start + length <= col("n_words"))
    words = F.slice(split("context", " "), start - col("context_start") + 1, length)
    return (
        salted_join(probes.filter(col("token").isNotNull()), prefixes, ["token"])
        .filter(when(long_enough & in_place, array_join(words, " ") == col("window")))
        .withColumn("span", struct(start.alias("start"), (start + length).alias("end")))
        .select("doc", "window", "span")
    )


def _count_covered_positions(spans: Column) -> Column:
    """The number of positions within any of the ordered ``spans``."""

    def extend(so_far: Column, span: Column) -> Column:
        end = greatest(so_far["end"], span["end"])
        n = so_far["n"] + end - greatest(so_far["end"], span["start"])
        return struct(n.alias("n"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("n"), zero.alias("end")), extend)["n"]


def _build_bloom_filter(tokens: DataFrame, n_expected: int) -> Broadcast:
    """The cells of a Bloom filter that every ``token`` passes, for ``_passing``."""
    cell_bits = min(n_expected.bit_length() + 3, _MAX_CELL_BITS)
    bits = (
        expr(f"shiftleft(1L, int(shiftright(token, {by}) & 63))") for by in _BIT_SHIFTS
    )
    filled = (
        tokens.groupBy(shiftrightunsigned("token", 64 - cell_bits))
        .agg(bit_or(reduce(lambda a, b: a.bitwiseOR(b), bits)))
        .toArrow()
    )
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[filled[0].to_numpy()] = filled[1].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _filter_shingles(
    words: Words, width: int, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first words and tokens of the shingles that pass a Bloom filter."""
    tokens = words.sketches(width)
    cell = cells[(tokens >> (65 - len(cells).bit_length())).view(np.int64)]
    first = np.flatnonzero(cell)
    for by in _BIT_SHIFTS:
        first = first[cell[first] >> (tokens[first] >> by & 63) & 1 == 1]
    first = first[words.owner[first] == words.owner[first + width - 1]]
    return first, tokens[first].view(np.int64)


def _generate_windows(
    rule: ContaminationRule, items: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    words = split_words(texts, ALPHANUMERIC)
    lengths = np.minimum(words.per_text, rule.window)
    for length in np.unique(lengths[lengths > 0]).tolist():
        first = words.windows(length)
        first = first[lengths[words.owner[first]] == length]
        width = min(length, rule.shingle)
        shingles = first[:, None] + np.arange(length - width + 1)
        yield {
            "item_id": items.take(words.owner[first]),
            "window": words.joined(first, first + length),
            "length": np.full(len(first), length),
            "tokens": list(words.sketches(width).view(np.int64)[shingles]),
        }


def _count_shingle_tokens(
    widths: list[int], cells: Broadcast, _: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    words = split_words(texts, ALPHANUMERIC)
    for width in widths:
        tokens, counts = np.unique(
            _filter_shingles(words, width, cells.value)[1], return_counts=True
        )
        yield {"token": tokens, "frequency": counts}


def _generate_probes(
    rule: ContaminationRule,
    widths: list[int],
    cells: Broadcast,
    docs: pa.Array,
    texts: pa.Array,
) -> Iterator[Columns]:
    """A row without a token per text, and a row per possible prefix with the words around it."""
    words = split_words(texts, ALPHANUMERIC)
    unset = dict.fromkeys(
        ("token", "position", "context_start", "context"), pa.nulls(len(docs))
    )
    yield {"doc": docs, "n_words": words.per_text, **unset}
    for width in widths:
        first, tokens = _filter_shingles(words, width, cells.value)
        owner = words.owner[first]
        reach = rule.window - width if width == rule.shingle else 0
        start = np.maximum(first - reach, words.bounds[owner])
        stop = np.minimum(first + width + reach, words.bounds[owner + 1])
        yield {
            "doc": docs.take(owner),
            "n_words": words.per_text[owner],
            "token": tokens,
            "position": first - words.bounds[owner],
            "context_start": start - words.bounds[owner],
            "context": words.joined(start, stop),
        }
