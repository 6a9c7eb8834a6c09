"""Split large Turtle and RDF/XML documents into chunks that can be parsed independently.

Dumps are often a single multi-gigabyte file, and neither syntax is directly splittable: a line may be inside a
multiline string or a comment, and its meaning depends on earlier declarations. The following steps find exact split
points without any task reading more than a few blocks of the file:

1. Summarize each block for every lexer state it could start in.
2. Scan a file's summaries in order, one small row per block, to resolve the actual states and split points.
3. Group the fragments between consecutive split points into a chunk.
4. Carry forward the declarations of earlier chunks and prepend them to each chunk.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.joins import lookup_join
from triplemill.operators.staging import stage
from triplemill.sources.grammar import BlankNodes, Triple


class BoundaryToken(NamedTuple):
    """A token that affects split points. ``left_open`` is its opening delimiter if the block ends inside it."""

    left_open: str
    depth_change: int
    may_cut_after: bool


class Syntax(NamedTuple):
    """Parsing and splitting rules for an RDF syntax.

    A block ends with a line feed or the ``block_end`` character. ``openers`` holds the opening delimiter of each
    construct that can span blocks; prepending one simulates starting inside it. ``declarations`` extracts from a chunk
    the declarations that later chunks depend on, and ``surroundings`` turns them into a header and footer per chunk.
    """

    parse: Callable[[str, BlankNodes], list[Triple]]
    landmark_pattern: re.Pattern
    landmark: Callable[[re.Match], BoundaryToken]
    openers: tuple[str, ...]
    block_end: str
    cut_depth: int
    declarations: Callable[[str, int], str]
    surroundings: Callable[[Iterable[str]], Iterator[tuple[str, str]]]

    def block_pattern(self, size: int) -> str:
        """Return a regex that matches blocks of ``size`` characters, extended to the next block delimiter."""
        return rf"(?s).{{1,{size}}}+(?:(?<![\n{self.block_end}])[^\n{self.block_end}]*+.?)?"


class _BlockSummary(NamedTuple):
    """A block's end state and the last of its shallowest split points. Depths are relative to the block start."""

    left_open: str = ""
    depth_change: int = 0
    cut: int | None = None
    cut_depth: int = 0


def _summarize_block(text: str, syntax: Syntax) -> dict[str, _BlockSummary]:
    @cache
    def summarize_from(start: int) -> _BlockSummary:
        depth, split_point, split_depth = 0, None, 0
        for match in syntax.landmark_pattern.finditer(text, start):
            open_delimiter, depth_change, can_split = syntax.landmark(match)
            if open_delimiter:
                return _BlockSummary(open_delimiter, depth, split_point, split_depth)
            depth += depth_change
            if can_split and (split_point is None or depth <= split_depth):
                split_point, split_depth = match.end(), depth
        return _BlockSummary("", depth, split_point, split_depth)

    def summarize_with_opener(opener: str) -> _BlockSummary:
        match = syntax.landmark_pattern.match(opener + text)
        open_delimiter, delta, can_split = syntax.landmark(match)
        summary = (
            _BlockSummary(open_delimiter)
            if open_delimiter
            else summarize_from(match.end() - len(opener))
        )
        if can_split and summary.cut is None:
            summary = summary._replace(cut=match.end() - len(opener))
        return summary._replace(
            depth_change=summary.depth_change + delta,
            cut_depth=summary.cut_depth + delta,
        )

    return {
        "": summarize_from(0),
        **{opener: summarize_with_opener(opener) for opener in syntax.openers},
    }


def _find_split_points(blocks: DataFrame, syntax: Syntax) -> DataFrame:
    """Return each block's starting ``chunk_no`` and the offset ``cut`` where the next chunk begins, if any."""

    def summarize_blocks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: json.dumps(_summarize_block(text, syntax)))

    def resolve_split_points(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block_no")
        open_delimiter, depth, split_points = "", 0, []
        for summaries_json in pdf.pop("outlines"):
            summary = _BlockSummary(*json.loads(summaries_json)[open_delimiter])
            split_points.append(
                summary.cut if depth + summary.cut_depth == syntax.cut_depth else None
            )
            open_delimiter = summary.left_open
            depth = depth + summary.depth_change
        pdf["cut"] = pd.array(split_points, dtype="Int32")
        return pdf.assign(chunk_no=pdf["cut"].notna().cumsum().shift(fill_value=0))

    summaries = blocks.select(
        "file_path",
        "block_no",
        F.pandas_udf(summarize_blocks, "string")("text").alias("outlines"),
    )
    schema = "file_path string, block_no long, cut int, chunk_no long"
    return summaries.groupBy("file_path").applyInPandas(resolve_split_points, schema)


def _add_header_and_footer(chunks: DataFrame, syntax: Syntax) -> DataFrame:
    def extract_declarations(texts: pd.Series, chunk_numbers: pd.Series) -> pd.Series:
        return pd.Series(map(syntax.declarations, texts, chunk_numbers), dtype=object)

    def propagate_declarations(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk_no")
        headers, footers = zip(*syntax.surroundings(pdf.pop("declared")))
        return pdf.assign(header=headers, footer=footers)

    keys = ["file_path", "chunk_no"]
    declarations = chunks.select(
        *keys,
        F.pandas_udf(extract_declarations, "string")("text", "chunk_no").alias(
            "declared"
        ),
    )
    schema = "file_path string, chunk_no long, header string, footer string"
    wrappers = declarations.groupBy("file_path").applyInPandas(
        propagate_declarations, schema
    )
    return lookup_join(chunks, wrappers, keys).select(
        *keys, F.concat("header", "text", "footer").alias("text")
    )


def self_contained_chunks(
    blocks: DataFrame, syntax: Syntax, task_bytes: int
) -> DataFrame:
    """Regroup consecutive file blocks ``(file_path, block_no, text)`` into chunks ``(file_path, chunk_no, text)``.

    A chunk is at most the size of two blocks plus a single statement or top-level element.
    """
    staged = stage(blocks, "blocks")
    # Text compresses so well that partitioning by file size would give far too few tasks for parsing.
    num_partitions = staged.size // task_bytes + 1
    with_splits = lookup_join(
        staged.frame,
        _find_split_points(staged.frame.repartition(num_partitions), syntax),
        ["file_path", "block_no"],
    )
    fragments = with_splits.selectExpr(
        "file_path",
        "block_no",
        "stack(2, chunk_no, coalesce(left(text, cut), text), chunk_no + 1, substr(text, cut + 1)) AS (chunk_no, piece)",
    ).where("piece IS NOT NULL")
    chunks = (
        fragments.repartition(num_partitions, "file_path", "chunk_no")
        .groupBy("file_path", "chunk_no")
        .agg(
            F.expr(
                "array_join(array_sort(collect_list(struct(block_no, piece))).piece, '') AS text"
            )
        )
    )
    return _add_header_and_footer(
        stage(chunks, "chunks").frame.repartition(num_partitions), syntax
    )
