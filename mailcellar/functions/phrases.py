"""Count phrase matches from term positions.

Both counting functions take ``aligned_positions``: for each phrase term, its positions in the text minus its
offset in the phrase. An exact match is then an aligned position common to all terms.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    concat,
    get,
    least,
    lit,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)


def shift_positions(positions: Column, offset: Column | int) -> Column:
    return transform(positions, lambda pos: pos + offset)


def count_phrases(aligned_positions: Column) -> Column:
    """Count exact phrase matches."""
    return size(
        aggregate(
            _array_tail(aligned_positions),
            aligned_positions[0],
            lambda acc, x: array_intersect(acc, x),
        )
    )


def count_near_phrases(aligned_positions: Column, slop: Column) -> Column:
    """Count the first term's positions from which all remaining terms match within ``slop`` total moves.

    Uses dynamic programming from the last term backwards: a position's cost is the minimum number of moves needed
    to match the rest of the phrase. The costs of two positions differ by at most their distance, so only the next
    term's nearest position on either side matters. A single sort finds these neighbours, regardless of the slop.
    """

    def propagate_costs(next_costs: Column, positions: Column) -> Column:
        def get_min_cost(entry: Column, position_index: Column) -> Column:
            pos = shiftright(entry["code"], 1)
            insertion_index = entry["place"] - position_index
            neighbours = (
                get(next_costs, insertion_index - 1),
                get(next_costs, insertion_index),
            )
            return _position_cost_struct(
                pos,
                least(
                    *(other["moves"] + F.abs(other["at"] - pos) for other in neighbours)
                ),
            )

        # Tag each position's lowest bit to distinguish the two terms after merging.
        tagged = concat(
            transform(next_costs["at"], lambda pos: 2 * pos),
            transform(positions, lambda pos: 2 * pos + 1),
        )
        merged = transform(
            sort_array(tagged),
            lambda code, index: struct(code.alias("code"), index.alias("place")),
        )
        return transform(
            F.filter(merged, lambda entry: entry["code"] % 2 != 0), get_min_cost
        )

    reversed_positions = reverse(aligned_positions)
    last_term_costs = transform(
        sort_array(reversed_positions[0]),
        lambda pos: _position_cost_struct(pos, lit(0)),
    )
    first_term_costs = aggregate(
        _array_tail(reversed_positions),
        last_term_costs.cast("array<struct<at: bigint, moves: bigint>>"),
        propagate_costs,
    )
    return size(F.filter(first_term_costs["moves"], lambda cost: cost <= slop))


def _position_cost_struct(pos: Column, cost: Column) -> Column:
    return struct(pos.alias("at"), cost.alias("moves"))


def _array_tail(array: Column) -> Column:
    return F.filter(array, lambda _, index: index > 0)
