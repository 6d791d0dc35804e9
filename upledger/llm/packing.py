"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Spark counts the pieces of each length, and minimum bin slack packing plans the sequences for the
whole corpus from those counts. Each piece is then assigned a slot by its rank within its length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from upledger.functions.numbers import quotient
from upledger.llm.bin_slack import plan_bins
from upledger.llm.columns import nested_literal, create_literal_df, indices
from upledger.llm.word_cache import ID_TYPE
from upledger.operators.ranking import with_running_total
from upledger.sources.scratch import materialize

PIECES_PER_BLOCK = 512

_SLOT_FIELDS = (
    "slot_length bigint, first_rank bigint, last_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def split_into_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Split each document's ``ids`` into numbered pieces with ``start``, ``length`` and ``ids``.

    Every piece except a document's first has ``capacity`` tokens. Null or empty ids yield no rows.
    """
    bytes_per_id = ID_TYPE.itemsize
    docs = encoded.select(
        "doc_id", "ids", quotient(octet_length("ids"), bytes_per_id).alias("tokens")
    )
    num_pieces = ceil(col("tokens") / capacity).cast("int")
    end = col("tokens") - (num_pieces - 1 - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    return docs.withColumn("piece", explode(indices(num_pieces))).select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        substring("ids", start * bytes_per_id + 1, (end - start) * bytes_per_id).alias(
            "ids"
        ),
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a token ``offset`` within that sequence.

    Sequences have no gaps. All rows are packed, including duplicates, and keep their other columns.
    Pieces of equal ``length`` are assigned slots in order of a hash of ``doc_id`` and ``piece``.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    df = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            "length",
            xxhash64("doc_id", "piece").alias("lot"),
            monotonically_increasing_id().alias("number"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces are not from 1 to {capacity} tokens long"
        )
    # The size of the packing plan is bounded by the capacity, regardless of corpus size.
    slots = create_literal_df(
        df.sparkSession, list(_plan_slots(counts, capacity)), _SLOT_FIELDS
    )
    in_rank_range = col("rank").between(col("first_rank"), col("last_rank"))
    relative_rank = col("rank") - col("first_rank")
    return (
        _with_rank(df, counts, capacity)
        .join(broadcast(slots), (col("length") == col("slot_length")) & in_rank_range)
        .select(
            "row.*",
            (col("first_sequence") + quotient(relative_rank, "per_sequence")).alias(
                "sequence_id"
            ),
            (
                col("first_offset")
                + relative_rank % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _with_rank(df: DataFrame, counts: Mapping[int, int], capacity: int) -> DataFrame:
    """Add a zero-based ``rank`` per length, splitting common lengths into blocks to avoid skew."""
    blocks_per_length = [
        counts.get(length, 0) // PIECES_PER_BLOCK + 1 for length in range(capacity + 1)
    ]
    num_blocks = get(
        nested_literal(blocks_per_length, "array<bigint>"), col("length").cast("int")
    )
    block = pmod(xxhash64("number"), num_blocks)
    ranked = with_running_total(df, ["length"], block, ["lot", "number"])
    return ranked.withColumn("rank", col("running_total") - 1)


def _plan_slots(counts: Mapping[int, int], capacity: int) -> Iterator[dict]:
    """Yield the rank range, first sequence and first offset for each bin pattern and length."""
    next_rank: Counter[int] = Counter()
    next_sequence_id = 0
    for pattern in plan_bins(counts, capacity):
        offset = 0
        for length, per_sequence in pattern.items.items():
            yield {
                "slot_length": length,
                "first_rank": next_rank[length],
                "last_rank": next_rank[length] + per_sequence * pattern.bins - 1,
                "per_sequence": per_sequence,
                "first_sequence": next_sequence_id,
                "first_offset": offset,
            }
            next_rank[length] += per_sequence * pattern.bins
            offset += per_sequence * length
        next_sequence_id += pattern.bins
