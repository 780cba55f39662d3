"""Optimal segmentation of words into subword pieces, implemented as a join and a fold.

Every substring of a word, up to the maximum piece length, is joined against the piece table. The
matches are the edges of the word's lattice, and the Viterbi algorithm runs as a fold over them.
Edges carry all the piece data that the fold needs, so the vocabulary isn't embedded in the plan.

Each edge is packed into a long, which Spark sorts and compares far more cheaply than a struct:

    unigram:  | end | is multibyte      | cost             | start | id |
    BPE:      | end | right part length | left part length | rank  | id |

Edges therefore sort by end position, and the single byte, which is always a piece, comes first at
each position. A BPE piece takes its parts and rank from its last merge; a single byte has only a
left part.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_prepend,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from funnelmart.llm.merges import ID_BITS, POSITION_BITS, endings
from funnelmart.llm.pieces import COST_BITS, Pieces

_COST_SHIFT = ID_BITS + POSITION_BITS
_MULTIBYTE_SHIFT = _COST_SHIFT + COST_BITS
_END_SHIFT = _MULTIBYTE_SHIFT + 1

_LENGTH_BITS = 7
_RIGHT_LENGTH_SHIFT = _END_SHIFT - _LENGTH_BITS
_LEFT_LENGTH_SHIFT = _RIGHT_LENGTH_SHIFT - _LENGTH_BITS
_RANK_BITS = _LEFT_LENGTH_SHIFT - ID_BITS


def _find_piece_occurrences(
    words: DataFrame, pieces: Pieces, packed: list[int]
) -> DataFrame:
    """Return the ``word``, ``start``, ``end`` and ``packed`` value of each piece occurrence."""
    piece_table = pa.table({"piece": pieces.table["piece"], "packed": packed})
    end, start = col("end"), col("start")
    min_start = greatest(end - pieces.longest, lit(0))
    # A nullable join key would evaluate the substring twice, once just for the null check.
    piece = coalesce(substring("word", start + 1, end - start), lit(b""))
    return (
        words.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn("start", explode(sequence(min_start, end - 1)))
        .withColumn("piece", piece)
        .join(broadcast(words.sparkSession.createDataFrame(piece_table)), "piece")
    )


def _extract_bit_field(packed: Column, shift: int, bits: int = POSITION_BITS) -> Column:
    return shiftright(packed, shift).bitwiseAND(2**bits - 1)


def _id(packed: Column) -> Column:
    return packed.bitwiseAND(2**ID_BITS - 1).cast("int")


def _if_else(condition: Column, then: Column, otherwise: Column) -> Column:
    """Call SQL ``if``, which is cheaper than ``when`` inside a fold, where Spark has no codegen."""
    return call_function("if", condition, then, otherwise)


def _pack_unigram_piece(piece: bytes, id_: int, cost: int) -> int:
    return (len(piece) > 1) << _MULTIBYTE_SHIFT | cost << _COST_SHIFT | id_


def _best_unigram_path(edges: Column) -> Column:
    """Return the piece ids along the best path of a unigram model.

    The best path to each position is packed like its last edge, but with the path's total cost.
    """

    def make_state(paths: Column, best: Column) -> Column:
        return struct(paths.alias("paths"), best.alias("best"))

    def get_predecessor(packed: Column, paths: Column) -> Column:
        return get(paths, _extract_bit_field(packed, ID_BITS))

    def extend_path(edge: Column, paths: Column) -> Column:
        prefix_cost = get_predecessor(edge, paths).bitwiseAND(-(2**_COST_SHIFT))
        return prefix_cost + edge.bitwiseAND(2**_MULTIBYTE_SHIFT - 1)

    def relax_edge(acc: Column, edge: Column) -> Column:
        paths, best = acc["paths"], acc["best"]
        finalized = array_append(paths, best)
        is_single_byte = edge.bitwiseAND(2**_MULTIBYTE_SHIFT) == 0
        relaxed = make_state(paths, least(best, extend_path(edge, paths)))
        return when(
            is_single_byte, make_state(finalized, extend_path(edge, finalized))
        ).otherwise(relaxed)

    def backtrack(state: Column) -> Column:
        def backtrack_step(path: Column, _: Column) -> Column:
            extended = array_prepend(path, get_predecessor(path[0], state["paths"]))
            return when(_extract_bit_field(path[0], ID_BITS) == 0, path).otherwise(
                extended
            )

        return transform(
            aggregate(state["paths"], array(state["best"]), backtrack_step), _id
        )

    initial_state = make_state(array().cast("array<long>"), lit(0).cast("long"))
    return aggregate(edges, initial_state, relax_edge, backtrack)


def _pack_bpe_piece(piece: bytes, id_: int, merges: list[int]) -> int:
    right_len, ranks = endings(merges)
    # A single byte isn't produced by a merge, so it ranks after every merged piece.
    rank = ranks[0] if right_len else 2**_RANK_BITS - 1
    return (
        right_len << _RIGHT_LENGTH_SHIFT
        | len(piece) - right_len << _LEFT_LENGTH_SHIFT
        | rank << ID_BITS
        | id_
    )


def _best_bpe_path(edges: Column) -> Column:
    """Return the piece ids along the best path of a BPE model.

    The best path has the lexicographically smallest merge list, but the lists needn't be
    materialized. An edge sorts after its right part, and becomes the best edge if and only if its
    last merge applies: the right part is the current best, and the left part was previously best
    and wasn't superseded by an earlier merge. The fold therefore keeps every edge that has been
    best, most recent first, each with a lookup label encoding its end and length.
    """

    def get_rank(edge: Column) -> Column:
        return edge.bitwiseAND(2**_RANK_BITS - 1 << ID_BITS)

    def get_part_lengths(edge: Column) -> tuple[Column, Column]:
        return _extract_bit_field(
            edge, _LEFT_LENGTH_SHIFT, _LENGTH_BITS
        ), _extract_bit_field(edge, _RIGHT_LENGTH_SHIFT, _LENGTH_BITS)

    def make_state(labels: Column, edges: Column) -> Column:
        return struct(labels.alias("labels"), edges.alias("edges"))

    def relax_edge(acc: Column, edge: Column) -> Column:
        (left_len, right_len), right_label = get_part_lengths(edge), shiftright(
            edge, _RIGHT_LENGTH_SHIFT
        )
        left_label = right_label + left_len - right_len * (2**_LENGTH_BITS + 1)
        left_successor = get(
            acc["edges"], array_position(acc["labels"], left_label) - 2
        )
        is_left_available = (get_rank(left_successor) > get_rank(edge)) | (
            get_rank(edge) == 0
        )
        is_single_byte = (
            edge.bitwiseAND(2**_LENGTH_BITS - 1 << _RIGHT_LENGTH_SHIFT) == 0
        )
        is_best = is_single_byte | (
            (right_label == get(acc["labels"], 0)) & is_left_available
        )
        labels = array_prepend(acc["labels"], right_label + left_len)
        return _if_else(
            is_best, make_state(labels, array_prepend(acc["edges"], edge)), acc
        )

    def make_path(end: Column, ids: Column) -> Column:
        return struct(end.alias("end"), ids.alias("ids"))

    def backtrack_step(path: Column, edge: Column) -> Column:
        end, (left_len, right_len) = shiftright(edge, _END_SHIFT), get_part_lengths(
            edge
        )
        extended = make_path(
            end - left_len - right_len, array_prepend(path["ids"], _id(edge))
        )
        return _if_else(end <= path["end"], extended, path)

    def backtrack(state: Column) -> Column:
        initial_path = make_path(
            lit(2**POSITION_BITS).cast("long"), array().cast("array<int>")
        )
        return aggregate(state["edges"], initial_path, backtrack_step)["ids"]

    empty_array = array().cast("array<long>")
    return aggregate(edges, make_state(empty_array, empty_array), relax_edge, backtrack)


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Encode each ``word`` as ``ids``. Words must be distinct, binary, non-empty and under 1 kB."""
    # This check also bounds the size of the broadcast table.
    if len(pieces.spellings) > 2**_RANK_BITS or pieces.longest >= 2**_LENGTH_BITS:
        raise ValueError(
            f"a vocabulary may have {2**_RANK_BITS} pieces of {2**_LENGTH_BITS - 1} bytes at most"
        )
    edge = shiftleft(col("end").cast("long"), _END_SHIFT) + col("packed")
    if pieces.by_merges:
        pack, viterbi = _pack_bpe_piece, _best_bpe_path
    else:
        pack = _pack_unigram_piece
        viterbi = _best_unigram_path
        edge = edge + shiftleft("start", ID_BITS)
    packed = list(map(pack, *pieces.table.to_pydict().values()))
    edges = sort_array(collect_list(edge)).alias("edges")
    lattices_df = (
        _find_piece_occurrences(words, pieces, packed).groupBy("word").agg(edges)
    )
    return lattices_df.select("word", viterbi(col("edges")).alias("ids"))
