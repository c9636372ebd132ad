"""Bounded groups of token sets, and exact Jaccard similarity matching within and between groups."""

from typing import NamedTuple

import numpy as np

from terrace.llm.words import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_start_mask,
)

# Tokens shared by more than 1 / DENSE_THRESHOLD of the set pairs are counted with a dense matrix
# product; rarer tokens are counted pairwise.
DENSE_THRESHOLD = 1024

Arrays = dict[str, np.ndarray]


class TokenGroup(NamedTuple):
    """A group of token sets, where set i has `sizes[i]` tokens and represents `copies[i]` documents.

    `columns` holds the concatenated tokens of all sets, as indices into the sorted `union`.
    Within the group, each set is linked to `n_links` documents. Sets in the same connected
    component share an anchor, which is the id of one set in that component.
    """

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    columns: np.ndarray
    anchors: np.ndarray
    n_links: np.ndarray


class _SparseTokenMatrix(NamedTuple):
    """The matchable tokens of a group's selected `members`, in coordinate (COO) format."""

    members: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    width: int


def build_token_group(
    set_ids: np.ndarray,
    doc_counts: np.ndarray,
    token_sets: list[np.ndarray],
    min_percent: int,
) -> TokenGroup:
    """Build the union of the token sets and link the pairs that meet the Jaccard threshold."""
    union, columns = np.unique(np.concatenate(token_sets), return_inverse=True)
    sizes = np.array([len(tokens) for tokens in token_sets])
    anchors = set_ids.copy()
    n_links = np.zeros_like(doc_counts)
    group = TokenGroup(
        set_ids, doc_counts, sizes, union, columns.astype(np.int32), anchors, n_links
    )
    candidates = _filter_candidate_sets(group, np.bincount(columns) > 1, min_percent)
    if len(candidates.members) > 1:
        linked = _meets_jaccard_threshold(candidates, candidates, min_percent)
        np.fill_diagonal(linked, False)
        n_links[candidates.members] = linked @ doc_counts[candidates.members]
        anchors[candidates.members] = _component_anchors(
            set_ids[candidates.members], *np.nonzero(np.triu(linked))
        )
    return group


def get_prefix_tokens(
    group: TokenGroup, group_frequencies: np.ndarray, prefix_lengths: np.ndarray
) -> Arrays:
    """Return the tokens among each set's `prefix_lengths` rarest that also occur in another group.

    `group_frequencies` is the number of groups that contain each token of the union. The result
    has one entry per token and anchor, with the count and the minimum and maximum size of its sets.
    """
    by_rarity = np.argsort(group_frequencies, kind="stable")
    set_indices = lengths_to_segment_ids(group.sizes)
    width = len(group.union)
    ranks = np.sort(set_indices * width + np.argsort(by_rarity)[group.columns]) % width
    columns = by_rarity[
        ranks[ranges(lengths_to_offsets(group.sizes)[:-1], prefix_lengths)]
    ]
    is_shared = group_frequencies[columns] > 1
    columns = columns[is_shared]
    set_indices = lengths_to_segment_ids(prefix_lengths)[is_shared]
    sort_order = np.lexsort((group.anchors[set_indices], columns))
    columns = columns[sort_order]
    set_indices = set_indices[sort_order]
    run_starts = np.flatnonzero(
        run_start_mask(columns) | run_start_mask(group.anchors[set_indices])
    )
    return {
        "token": group.union[columns[run_starts]],
        "anchor": group.anchors[set_indices[run_starts]],
        "n_sets": np.diff(run_starts, append=len(columns)),
        "min_size": np.minimum.reduceat(group.sizes[set_indices], run_starts),
        "max_size": np.maximum.reduceat(group.sizes[set_indices], run_starts),
    }


def find_links_between_groups(
    left: TokenGroup, right: TokenGroup, min_percent: int
) -> Arrays | None:
    """Return the link count and smallest reachable anchor of each set linked to the other group.

    Returns None without scanning the right group's sets if no left set overlaps its union enough.
    """
    queries = _filter_candidate_sets(
        left, np.isin(left.union, right.union, assume_unique=True), min_percent
    )
    if not len(queries.members):
        return None
    candidates = _filter_candidate_sets(
        right, np.isin(right.union, left.union, assume_unique=True), min_percent
    )
    linked = _meets_jaccard_threshold(queries, candidates, min_percent)
    left_rows, right_rows = np.nonzero(linked)
    anchors = np.concatenate(
        [left.anchors[queries.members], right.anchors[candidates.members]]
    )
    unique_anchors, nodes = np.unique(anchors, return_inverse=True)
    links = {
        "set_id": np.concatenate(
            [left.set_ids[queries.members], right.set_ids[candidates.members]]
        ),
        "anchor": anchors,
        "reached": _component_anchors(
            unique_anchors, nodes[left_rows], nodes[right_rows + len(queries.members)]
        )[nodes],
        "n_links": np.concatenate(
            [
                linked @ right.copies[candidates.members],
                left.copies[queries.members] @ linked,
            ]
        ),
    }
    return {name: values[links["n_links"] > 0] for name, values in links.items()}


def _filter_candidate_sets(
    group: TokenGroup, token_mask: np.ndarray, min_percent: int
) -> _SparseTokenMatrix:
    """Return the sets that could meet the threshold if only union tokens in `token_mask` can match.

    A set's fraction of matchable tokens is an upper bound on its similarity to any other set.
    """
    set_indices = lengths_to_segment_ids(group.sizes)
    is_matchable = token_mask[group.columns]
    max_overlaps = np.bincount(set_indices[is_matchable], minlength=len(group.sizes))
    passed = 100 * max_overlaps >= min_percent * group.sizes
    column_map = lengths_to_offsets(token_mask)
    rows = lengths_to_segment_ids(max_overlaps[passed])
    columns = column_map[group.columns[is_matchable & passed[set_indices]]]
    return _SparseTokenMatrix(
        np.flatnonzero(passed), group.sizes[passed], rows, columns, column_map[-1]
    )


def _meets_jaccard_threshold(
    left: _SparseTokenMatrix, right: _SparseTokenMatrix, min_percent: int
) -> np.ndarray:
    overlaps = _intersection_sizes(left, right)
    return 100 * overlaps >= min_percent * (
        np.add.outer(left.sizes, right.sizes) - overlaps
    )


def _intersection_sizes(
    left: _SparseTokenMatrix, right: _SparseTokenMatrix
) -> np.ndarray:
    """Return the number of tokens shared by each pair of left and right sets."""
    shape = len(left.sizes), len(right.sizes)
    left_counts, right_counts = (
        np.bincount(side.columns, minlength=side.width) for side in (left, right)
    )
    is_dense = left_counts * right_counts * DENSE_THRESHOLD > shape[0] * shape[1]
    dense_columns = lengths_to_offsets(is_dense)

    def build_incidence_matrix(side: _SparseTokenMatrix) -> np.ndarray:
        matrix = np.zeros((len(side.sizes), dense_columns[-1]))
        mask = is_dense[side.columns]
        matrix[side.rows[mask], dense_columns[side.columns[mask]]] = 1
        return matrix

    overlaps = (build_incidence_matrix(left) @ build_incidence_matrix(right).T).astype(
        np.int64
    )
    is_sparse = ~is_dense[left.columns]
    if is_sparse.any():
        columns = left.columns[is_sparse]
        right_rows = right.rows[np.argsort(right.columns)]
        matching_rows = right_rows[
            ranges(lengths_to_offsets(right_counts)[columns], right_counts[columns])
        ]
        pair_indices = (
            np.repeat(left.rows[is_sparse] * shape[1], right_counts[columns])
            + matching_rows
        )
        overlaps += np.bincount(pair_indices, minlength=overlaps.size).reshape(shape)
    return overlaps


def _component_anchors(
    set_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the first set id in each set's connected component. Edges index into `set_ids`."""
    roots = np.arange(len(set_ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return set_ids[roots]
