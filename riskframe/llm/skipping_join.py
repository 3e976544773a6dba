"""Exact set similarity join within one tile, using index-level and answer-level skipping.

Both are from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.batches import concat_ranges, run_starts
from riskframe.llm.links import LinkCounter, get_tile_block_pairs


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity and its derived filter bounds, computed in exact integer arithmetic."""

    percent: int

    def overlap(self, size, other_size):
        """Return the minimum number of tokens that sets of these sizes must share to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def smallest_partner(self, size):
        """Return the minimum size of a set that can match a set of this size."""
        return -(-self.percent * size // 100)

    def largest_partner(self, size, position):
        """Return the maximum size of a matching set, given the position of the first shared token in this set."""
        return (size - position) * (100 + self.percent) // self.percent - size

    def prefix_length(self, size):
        """Return the prefix filter length: matching sets must share a token within their prefixes."""
        return size - self.smallest_partner(size) + 1


class PrefixIndex:
    """An inverted index of prefix tokens, with posting lists split into blocks by set size and sorted by position.

    All entries in a block share the same maximum position that still allows enough overlap, so a probe scans the
    block up to that position and skips the rest.
    """

    def __init__(self, members: pa.Table, threshold: JaccardThreshold):
        self.threshold = threshold
        self.sizes = members["size"].to_numpy()
        self.stride = int(self.sizes.max()) + 1
        member_indices = pc.list_parent_indices(members["prefix"]).to_numpy()
        self.bounds = np.searchsorted(member_indices, np.arange(len(self.sizes) + 1))
        self.positions = (
            np.arange(len(member_indices))
            + (members["n_private"].to_numpy() - self.bounds[:-1])[member_indices]
        )
        self.tokens = np.unique(
            pc.list_flatten(members["prefix"]).to_numpy(), return_inverse=True
        )[1]
        is_owned = np.zeros(len(member_indices), bool)
        owned_member_indices = pc.list_parent_indices(members["owned"]).to_numpy()
        is_owned[
            self.bounds[owned_member_indices]
            + pc.list_flatten(members["owned"]).to_numpy()
        ] = True

        sizes = self.sizes[member_indices]
        blocks = self.tokens * self.stride + sizes
        entries = np.flatnonzero(
            threshold.largest_partner(sizes, self.positions) >= sizes
        )
        entries = entries[np.lexsort((self.positions[entries], blocks[entries]))]
        self.block_starts = run_starts(blocks[entries])
        self.block_keys = blocks[entries][self.block_starts]
        self.entry_keys = (
            np.searchsorted(self.block_keys, blocks[entries]) * self.stride
            + self.positions[entries]
        )
        self.entry_holders = member_indices[entries]
        self.entry_is_owned = is_owned[entries]

    def candidates(self, member: int) -> np.ndarray:
        """Return the earlier members that pass the size and position filters and that this cell must verify.

        Each pair is verified by the cell that owns the posting list of its first shared token.
        """
        prefix_slice = slice(*self.bounds[member : member + 2])
        size = self.sizes[member]
        token_keys = self.tokens[prefix_slice] * self.stride
        max_sizes = np.minimum(
            size, self.threshold.largest_partner(size, self.positions[prefix_slice])
        )
        blocks = concat_ranges(
            np.searchsorted(
                self.block_keys, token_keys + self.threshold.smallest_partner(size)
            ),
            np.searchsorted(self.block_keys, token_keys + max_sizes, "right"),
        )
        set_sizes = self.block_keys[blocks] % self.stride
        max_positions = set_sizes - self.threshold.overlap(size, set_sizes)
        scan_ends = np.searchsorted(
            self.entry_keys, blocks * self.stride + max_positions, "right"
        )
        hits = concat_ranges(self.block_starts[blocks], scan_ends)

        first_hit = np.full(len(self.sizes), len(hits))
        np.minimum.at(first_hit, self.entry_holders[hits], np.arange(len(hits)))
        return np.flatnonzero(
            np.append(self.entry_is_owned[hits], False)[first_hit[:member]]
        )


class OverlapCounter:
    """Compute exact overlaps between one set and all sets in the tile by incrementally updating the previous result.

    Only the posting lists of tokens that differ from the previously queried set are read: a few lists instead of
    hundreds for near duplicates. Dissimilar sets are counted from scratch when that is cheaper.
    """

    def __init__(self, sets: list[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens)
        self.postings = np.repeat(
            np.arange(len(sets), dtype=np.int32), list(map(len, sets))
        )[order]
        self.starts = run_starts(tokens[order])
        self.lengths = np.diff(self.starts, append=len(tokens))
        list_ids = np.empty(len(tokens), np.int32)
        list_ids[order] = np.repeat(np.arange(len(self.starts)), self.lengths)
        self.lists_of = np.split(list_ids, np.cumsum(list(map(len, sets)))[:-1])
        self.last_lists = list_ids[:0]
        self.last_answer = np.zeros(len(sets), np.int64)

    def of(self, member: int) -> np.ndarray:
        """Return the number of tokens that each set shares with ``member``."""
        list_ids = self.lists_of[member]
        added = np.setdiff1d(list_ids, self.last_lists, assume_unique=True)
        removed = np.setdiff1d(self.last_lists, list_ids, assume_unique=True)
        if (
            self.lengths[added].sum() + self.lengths[removed].sum()
            < self.lengths[list_ids].sum()
        ):
            overlaps = self.last_answer + self.count(added) - self.count(removed)
        else:
            overlaps = self.count(list_ids)
        self.last_lists, self.last_answer = list_ids, overlaps
        return overlaps

    def count(self, list_ids: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each set."""
        entries = concat_ranges(
            self.starts[list_ids], self.starts[list_ids] + self.lengths[list_ids]
        )
        return np.bincount(self.postings[entries], minlength=len(self.lists_of))


def join_tile(members: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Find and count the matching pairs assigned to this tile."""
    members = members.sort_by([("size", "ascending"), ("node", "ascending")])
    index = PrefixIndex(members, threshold)
    link_counter = LinkCounter(members)
    blocks, paired_blocks = get_tile_block_pairs(members)
    overlaps = None
    for member in range(1, len(members)):
        candidates = index.candidates(member)
        candidates = candidates[blocks[candidates] == paired_blocks[member]]
        if len(candidates):
            overlaps = overlaps or OverlapCounter(
                [
                    np.frombuffer(tokens, np.int64)
                    for tokens in members["tokens"].to_pylist()
                ]
            )
            min_overlaps = threshold.overlap(
                index.sizes[member], index.sizes[candidates]
            )
            link_counter.link(
                member, candidates[overlaps.of(member)[candidates] >= min_overlaps]
            )
    return link_counter.table()
