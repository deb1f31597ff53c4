"""Match cars to free spaces through shared airports, without enumerating pairs of lots.

Each iteration assigns every lot-day to one of its airports that still has both cars to move and
free spaces on that date. Cars and spaces are queued separately per airport and matched by position.
All lots rank airports in the same pseudo-random order, so an airport that outranks its neighbours
is assigned all of its lots at once and is fully resolved. This converges in a few iterations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    last,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lotwatch.operators.availability import LOT_DAY_KEYS
from lotwatch.operators.frames import create_empty_df, union_by_name
from lotwatch.operators.ordered import with_running_total
from lotwatch.operators.skew import skew_join
from lotwatch.session import materialize, materialize_and_count

_AIRPORT_DAY_KEYS = ["near_id", "avail_date"]
_MOVES_SCHEMA = "avail_date date, from_lot_id bigint, to_lot_id bigint, spaces bigint"
# Queues are split into sections of this many positions, which are matched independently.
_SECTION_SIZE = 4096


def match_spaces(balances: DataFrame, num_queue_blocks: int = 256) -> DataFrame:
    """Compute moves of ``spaces`` between lots until no airport-day has both cars and free spaces.

    ``balances`` has one row per ``lot_id``, ``avail_date`` and ``near_id``. ``balance`` is the same
    for all airports of a lot-day: positive for free spaces, negative for cars to move. Positions
    in each queue are computed in up to ``num_queue_blocks`` tasks.
    """
    moves = [create_empty_df(balances.sparkSession, StructType.fromDDL(_MOVES_SCHEMA))]
    balances = materialize(balances)
    while True:
        balances, num_remaining = materialize_and_count(_filter_matchable(balances))
        if not num_remaining:
            break
        moves.append(
            materialize(_match_queues(_choose_airport(balances), num_queue_blocks))
        )
        balances = _apply_moves(balances, moves[-1])
    by_route = union_by_name(moves).groupBy("avail_date", "from_lot_id", "to_lot_id")
    return by_route.agg(F.sum("spaces").alias("spaces"))


def _filter_matchable(balances: DataFrame) -> DataFrame:
    is_matchable = (F.min("balance") < 0) & (F.max("balance") > 0)
    airport_days = (
        balances.groupBy(*_AIRPORT_DAY_KEYS)
        .agg(is_matchable.alias("has_both"))
        .filter("has_both")
    )
    return skew_join(balances, airport_days, _AIRPORT_DAY_KEYS, "left_semi")


def _choose_airport(balances: DataFrame) -> DataFrame:
    preferred_airport = min_by("near_id", xxhash64(*_AIRPORT_DAY_KEYS)).alias("near_id")
    return balances.groupBy(*LOT_DAY_KEYS, "balance").agg(preferred_airport)


def _match_queues(balances: DataFrame, num_queue_blocks: int) -> DataFrame:
    entries = balances.withColumns(
        {"sends": col("balance") < 0, "size": F.abs("balance")}
    )
    block = pmod(xxhash64("lot_id"), lit(num_queue_blocks))
    queued = with_running_total(
        entries, [*_AIRPORT_DAY_KEYS, "sends"], "lot_id", block, "size"
    )

    start = col("before")
    end = col("before") + col("size")
    section = col("section")
    sections = sequence(floor(start / _SECTION_SIZE), floor((end - 1) / _SECTION_SIZE))
    segments = queued.withColumn("section", explode(sections)).withColumns(
        {
            "place": greatest(start, section * _SECTION_SIZE),
            "piece": struct(
                "lot_id", least(end, (section + 1) * _SECTION_SIZE).alias("end")
            ),
        }
    )
    # A move begins at each segment's start. Forward-fill both queues to get its sender and receiver.
    window = Window.partitionBy(*_AIRPORT_DAY_KEYS, "section").orderBy("place", "sends")
    sender, receiver = (
        last(when(side, col("piece")), ignorenulls=True).over(window)
        for side in (col("sends"), ~col("sends"))
    )
    paired = segments.select(
        "avail_date", "place", sender.alias("sender"), receiver.alias("receiver")
    )
    moves = paired.dropna().select(
        "avail_date",
        col("sender.lot_id").alias("from_lot_id"),
        col("receiver.lot_id").alias("to_lot_id"),
        (least("sender.end", "receiver.end") - col("place")).alias("spaces"),
    )
    return moves.filter(col("spaces") > 0)


def _apply_moves(balances: DataFrame, moves: DataFrame) -> DataFrame:
    outgoing = moves.select(col("from_lot_id").alias("lot_id"), "avail_date", "spaces")
    incoming = moves.select("to_lot_id", "avail_date", -col("spaces"))
    deltas = (
        outgoing.union(incoming)
        .groupBy(*LOT_DAY_KEYS)
        .agg(F.sum("spaces").alias("change"))
    )
    return (
        balances.join(deltas, LOT_DAY_KEYS, "left")
        .withColumn("balance", col("balance") + zeroifnull("change"))
        .filter(col("balance") != 0)
        .drop("change")
    )
