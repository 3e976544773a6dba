"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document is split at pre-token boundaries into short leaves. A segment tree over the leaves sums character
and token counts, and is stored in a column alongside the text. An edit looks up the affected leaves in the tree,
re-encodes only those and updates their ancestors' sums.
"""

from collections.abc import Sequence
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from riskframe.llm.batches import (
    vectorize_row_function,
    text_or_empty,
    with_batch_columns,
)
from riskframe.llm.byte_bpe import ByteBpeCodec, split_at_safe_boundaries
from riskframe.llm.vocabularies import make_worker_loader
from riskframe.operators.joins import lookup_join

LEAF_CHARS = 128

_EDIT_RESULT_SCHEMA = "text STRING, tree BINARY, n_tokens BIGINT, n_edits BIGINT, n_refused BIGINT, reencoded_chars BIGINT"
_CHARS, _TOKENS = 0, 1


class SegmentTree:
    """Sums of (characters, tokens). Node 1 is the root, node n has children 2n and 2n + 1; leaves may be empty."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: Sequence[Sequence[int]]) -> "SegmentTree":
        """Build a tree from per-leaf (characters, tokens) counts."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), "<i4")
        nodes[width : width + len(leaves)] = np.reshape(leaves, (-1, 2))
        while width > 1:
            nodes[width // 2 : width] = (
                nodes[width : 2 * width : 2] + nodes[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialize a tree produced by ``to_bytes``."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return self.nodes.tobytes()

    @property
    def n_chars(self) -> int:
        """The length of the whole text."""
        return int(self.nodes[1, _CHARS])

    @property
    def n_tokens(self) -> int:
        """The token count of the whole text."""
        return int(self.nodes[1, _TOKENS])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the node index and the start and end character offsets of the leaf containing ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.nodes):
            node *= 2
            left_chars = int(self.nodes[node, _CHARS])
            if position >= start + left_chars:
                node, start = node + 1, start + left_chars
        return node, start, start + int(self.nodes[node, _CHARS])

    def replace(self, first: int, last: int, leaves: Sequence[Sequence[int]]) -> None:
        """Replace the leaf nodes ``first`` through ``last`` with ``leaves``.

        Up to two leaves can be merged into one node. If they still do not fit, the tree is rebuilt from the
        stored counts.
        """
        capacity = last - first + 1
        if (
            sum(chars for chars, _ in leaves) > 2 * LEAF_CHARS * capacity
            and len(leaves) > capacity
        ):
            all_leaves = np.concatenate(
                [
                    self.nodes[len(self.nodes) // 2 : first],
                    leaves,
                    self.nodes[last + 1 :],
                ]
            )
            self.nodes = self.over(all_leaves[all_leaves[:, _CHARS] > 0]).nodes
            return
        if len(leaves) > capacity:
            leaves = [
                np.add(*pair)
                for pair in zip_longest(leaves[::2], leaves[1::2], fillvalue=(0, 0))
            ]
        self.nodes[first : last + 1] = [*leaves, *[(0, 0)] * (capacity - len(leaves))]
        while first > 1:
            first, last = first // 2, last // 2
            children = self.nodes[2 * first : 2 * last + 2]
            self.nodes[first : last + 1] = children[::2] + children[1::2]


def count_tokens(docs_df: DataFrame, rank_path: str) -> DataFrame:
    """Add each text's ``n_tokens`` and the ``tree`` that ``apply_edits`` needs. Persist the result to reuse both.

    Null text is treated as empty. Every row is counted independently, including duplicates. Existing columns
    with these names are replaced; all others are preserved.
    """
    load_codec = make_worker_loader(docs_df.sparkSession, rank_path, ByteBpeCodec)

    def make_batch_fn():
        codec = load_codec()

        def count_text_tokens(text: str) -> tuple[bytes, int]:
            tree = SegmentTree.over(_measure_leaves(codec, text))
            return tree.to_bytes(), tree.n_tokens

        return vectorize_row_function(count_text_tokens)

    return with_batch_columns(
        docs_df, "tree BINARY, n_tokens BIGINT", make_batch_fn, text_or_empty()
    )


def attach_edits(docs_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Deduplicate ``(doc_id, start, end, replacement)`` rows and join them to each document as an ``edits`` array.

    Edits with a null or unmatched ``doc_id`` are dropped.
    """
    grouped_edits = edits_df.dropna(subset=["doc_id"]).groupBy("doc_id")
    doc_edits_df = grouped_edits.agg(
        collect_set(struct("start", "end", "replacement")).alias("edits")
    )
    return lookup_join(docs_df.drop("edits"), doc_edits_df, ["doc_id"])


def apply_edits(docs_df: DataFrame, rank_path: str) -> DataFrame:
    """Apply each row's ``edits`` and update its ``text``, ``tree`` and ``n_tokens``.

    An edit replaces the character range ``[start, end)`` of the original text with ``replacement`` (null deletes
    the range). Edits are applied in order of start, end and replacement. An edit is rejected if it has a null
    offset, is out of bounds or overlaps an earlier edit. Null ``edits`` are a no-op. If a row's tree is null or
    does not match the text length, the row is recounted from scratch.

    ``n_edits``, ``n_refused`` and ``reencoded_chars`` report the work done and replace columns with those names.
    The result can be edited again.
    """
    load_codec = make_worker_loader(docs_df.sparkSession, rank_path, ByteBpeCodec)

    def make_batch_fn():
        codec = load_codec()
        return vectorize_row_function(
            lambda text, tree_bytes, edits: _edit_document(
                codec, text, tree_bytes, edits or []
            )
        )

    return with_batch_columns(
        docs_df,
        _EDIT_RESULT_SCHEMA,
        make_batch_fn,
        text_or_empty(),
        col("tree"),
        col("edits"),
    ).drop("edits")


def _measure_leaves(codec: ByteBpeCodec, text: str) -> list[tuple[int, int]]:
    return [
        (len(leaf), len(codec.encode_segment(leaf)))
        for leaf in split_at_safe_boundaries(text, LEAF_CHARS)
    ]


def _filter_valid_edits(
    edits: list[dict | None], text_length: int
) -> list[tuple[int, int, str]]:
    candidates = [
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    valid_edits, prev_end = [], 0
    for start, end, replacement in sorted(
        (edit["start"], edit["end"], edit["replacement"] or "") for edit in candidates
    ):
        if prev_end <= start <= end <= text_length:
            valid_edits.append((start, end, replacement))
            prev_end = end
    return valid_edits


def _find_dirty_regions(
    tree: SegmentTree, edits: list[tuple[int, int, str]]
) -> list[list[int]]:
    """Return the leaf-aligned regions to re-encode, as [start, end, length delta].

    Whether a leaf boundary is safe depends on the character on either side of it. Each region therefore extends
    one character beyond its edits, so that its outer boundaries remain safe.
    """
    regions = []
    for start, end, replacement in edits:
        _, region_start, _ = tree.locate(max(start - 1, 0))
        _, _, region_end = tree.locate(max(min(end, tree.n_chars - 1), 0))
        length_delta = len(replacement) - (end - start)
        if regions and region_start < regions[-1][1]:
            regions[-1][1:] = region_end, regions[-1][2] + length_delta
        else:
            regions.append([region_start, region_end, length_delta])
    return regions


def _edit_document(
    codec: ByteBpeCodec, text: str, tree_bytes: bytes | None, edits: list[dict | None]
) -> tuple:
    valid_edits = _filter_valid_edits(edits, len(text))
    parts, prev_end = [], 0
    for start, end, replacement in valid_edits:
        parts += text[prev_end:start], replacement
        prev_end = end
    edited_text = "".join([*parts, text[prev_end:]])

    tree = SegmentTree.from_bytes(tree_bytes) if tree_bytes and text else None
    if tree is None or tree.n_chars != len(text):
        tree = SegmentTree.over(_measure_leaves(codec, edited_text))
        reencoded_chars = len(edited_text)
    else:
        shift = reencoded_chars = 0
        for start, end, length_delta in _find_dirty_regions(tree, valid_edits):
            region = edited_text[start + shift : end + shift + length_delta]
            tree.replace(
                tree.locate(start + shift)[0],
                tree.locate(end + shift - 1)[0],
                _measure_leaves(codec, region),
            )
            shift = shift + length_delta
            reencoded_chars = reencoded_chars + len(region)
    return (
        edited_text,
        tree.to_bytes(),
        tree.n_tokens,
        len(valid_edits),
        len(edits) - len(valid_edits),
        reencoded_chars,
    )
