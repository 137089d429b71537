"""Extract the main text of web pages by diffing each against its nearest neighbour on its host.

Pages with adjacent URLs usually share a template, so the lines in their longest common subsequence
(LCS) are removed as boilerplate. This needs no site-specific rules, but it misses adverts that vary
between pages and mistakes a paragraph shared by two articles for boilerplate. Where the markup
declares a line's role, that role takes precedence and resolves both cases.

Only line hashes are sorted, joined and aligned. Pages are numbered with a range-partitioned sort,
so even a heavily skewed host is spread across tasks like any other.
"""

import zlib
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import batched
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import apply_text_udf, struct_array, unique_column_name
from millwright.llm.html_lines import LineRole, extract_lines
from millwright.llm.texts import TextBatch
from millwright.operators.numbering import numbered
from millwright.sources.scratch import materialize, materialized, releasing_shuffles

# Captures the host and path of an absolute URL.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
_PAGE_SCHEMA = "hashes binary, lines binary, numbers array<int>"
_STRIP_LINES = 2**13


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    output_column: str = "text",
    use_markup: bool = True,
) -> DataFrame:
    """Add ``output_column`` (the main text) and ``n_shared`` (lines shared with the neighbour).

    The text has one line per block, with character references decoded and whitespace collapsed. A
    line is removed if the neighbour shares it, unless the markup declares it article prose. It is
    also removed if the markup declares it a menu, header, footer, sidebar, notice, advert, form or
    comment. With ``use_markup=False`` only the diff is used. Scripts and styles are never included.

    The neighbour is the previous or next page on the host, ordered by path. Among those that share
    a line, the one with more leading directories in common is chosen, with ties broken by fewer
    shared lines. A path crawled several times is represented by its version with the most lines,
    and a page with no lines is never a neighbour. Pages with identical lines are deduplicated for
    the comparison, so copies and duplicate rows get the same text. A page with no neighbour or no
    parseable URL is filtered by its markup alone. Null or empty HTML yields an empty string.
    """
    host = F.lower(F.regexp_extract(url_column, _URL_PATTERN, 1))
    path = F.rtrim(F.regexp_extract(url_column, _URL_PATTERN, 2), F.lit("/"))
    outlines = pages.where(host != "").select(
        host.alias("host"),
        path.alias("path"),
        apply_text_udf(_compute_outlines, "binary", html_column).alias("hashes"),
    )
    with releasing_shuffles(pages.sparkSession):
        shared_lines = _find_shared_lines(outlines)

    page_column, join_key, shared_column = (
        unique_column_name(pages, name) for name in ("_page", "_key", "_shared")
    )
    flags = F.coalesce(shared_column, F.array())
    parsed_page = F.col(page_column)
    result_columns = {
        output_column: apply_text_udf(
            _assemble_text,
            "string",
            parsed_page["lines"],
            parsed_page["numbers"],
            flags,
        ),
        "n_shared": F.size(F.array_remove(flags, False)),
    }
    return (
        pages.withColumn(
            page_column,
            apply_text_udf(
                partial(_parse_pages, use_markup), _PAGE_SCHEMA, html_column
            ),
        )
        .withColumn(join_key, _outline_key(host, parsed_page["hashes"]))
        .withColumn(page_column, parsed_page.dropFields("hashes"))
        .join(shared_lines.toDF(join_key, shared_column), join_key, "left")
        .withColumns(result_columns)
        .drop(page_column, join_key, shared_column)
    )


def _outline_key(host: Column, hashes: Column) -> Column:
    return F.struct(F.xxhash64(host).alias("host"), F.xxhash64(hashes).alias("lines"))


def _find_shared_lines(outlines: DataFrame) -> DataFrame:
    """Return the join key and shared-line flags for each distinct outline that has a neighbour.

    An outline is the sequence of a page's line hashes.
    """
    first_paths = outlines.groupBy("host", "hashes").agg(F.min("path").alias("path"))
    join_key = _outline_key(F.col("host"), F.col("hashes"))
    flags = apply_text_udf(
        _flag_shared_lines, "array<boolean>", "hashes", "path", "before", "after"
    )
    with materialized(first_paths) as distinct_outlines:
        distinct_outlines = distinct_outlines.where(F.length("hashes") > 0)
        with_neighbours = distinct_outlines.join(
            _find_adjacent_pages(distinct_outlines), ["host", "path"]
        )
        return materialize(
            with_neighbours.select(join_key.alias("key"), flags.alias("shared"))
        )


def _find_adjacent_pages(outlines: DataFrame) -> DataFrame:
    """Return the pages ``before`` and ``after`` each ``host`` and ``path`` that has a neighbour."""
    longest_outline = F.max(F.struct(F.length("hashes"), "hashes"))["hashes"]
    paths = outlines.groupBy("host", "path").agg(longest_outline.alias("hashes"))
    ordered = numbered(paths, ["host", "path"], "place")
    with_neighbours = ordered.drop("hashes")
    for side, offset in (("before", 1), ("after", -1)):
        neighbour = F.struct("path", "hashes").alias(side)
        shifted = ordered.select(
            "host", (F.col("place") + offset).alias("place"), neighbour
        )
        with_neighbours = with_neighbours.join(shifted, ["host", "place"], "left")
    return with_neighbours.where("before IS NOT NULL OR after IS NOT NULL").drop(
        "place"
    )


def _read(pages: TextBatch) -> list[list[tuple[str, LineRole]]]:
    return [
        extract_lines(pages[row].decode(errors="replace")) for row in range(len(pages))
    ]


def _hash_lines(lines: Sequence[tuple[str, LineRole]]) -> bytes:
    return np.array([zlib.crc32(text.encode()) for text, _ in lines], "<u4").tobytes()


def _compute_outlines(pages: TextBatch) -> pa.Array:
    return pa.array([_hash_lines(lines) for lines in _read(pages)], pa.binary())


def _parse_pages(use_markup: bool, pages: TextBatch) -> pa.Array:
    """Return each page's line hashes, plus its candidate content lines compressed for the shuffle.

    ``numbers`` holds each candidate's line index in the page, or null if it is kept even if shared.
    """
    compress = zstandard.ZstdCompressor().compress
    hashes = []
    texts = []
    line_numbers = []
    for lines in _read(pages):
        roles = [role if use_markup else LineRole.UNDECLARED for _, role in lines]
        candidate_indices = [
            i for i, role in enumerate(roles) if role is not LineRole.FURNITURE
        ]
        hashes.append(_hash_lines(lines))
        texts.append(
            compress("\n".join([lines[i][0] for i in candidate_indices]).encode())
        )
        line_numbers.append(
            [None if roles[i] is LineRole.PROSE else i for i in candidate_indices]
        )
    return struct_array(
        hashes=pa.array(hashes, pa.binary()),
        lines=pa.array(texts, pa.binary()),
        numbers=pa.array(line_numbers, pa.list_(pa.int32())),
    )


def _assemble_text(packed: TextBatch, numbers: pa.Array, flags: pa.Array) -> pa.Array:
    """Build each page's text from its ``_parse_pages`` lines, dropping shared boilerplate."""
    decompress = zstandard.ZstdDecompressor().decompress
    texts = []
    for row, (line_numbers, shared_flags) in enumerate(
        zip(numbers.to_pylist(), flags.to_pylist())
    ):
        shared_indices = {i for i, is_shared in enumerate(shared_flags) if is_shared}
        lines = zip(line_numbers, decompress(packed[row]).split(b"\n"))
        texts.append(b"\n".join([line for i, line in lines if i not in shared_indices]))
    return pa.array(texts, pa.string())


def _flag_shared_lines(
    outlines: TextBatch, paths: pa.Array, before: pa.Array, after: pa.Array
) -> pa.Array:
    """Flag the lines that each outline shares with its nearest neighbour."""
    flags = []
    pages = zip(paths.to_pylist(), before.to_pylist(), after.to_pylist())
    for row, (path, *neighbours) in enumerate(pages):
        line_hashes, candidates = np.frombuffer(outlines[row], "<u4").tolist(), []
        for neighbour in filter(None, neighbours):
            if shared_indices := longest_common_subsequence(
                line_hashes, np.frombuffer(neighbour["hashes"], "<u4").tolist()
            ):
                common_dirs = commonprefix(
                    [path.split("/")[:-1], neighbour["path"].split("/")[:-1]]
                )
                candidates.append(
                    (-len(common_dirs), len(shared_indices), shared_indices)
                )
        shared_indices = set(min(candidates)[2]) if candidates else ()
        flags.append([i in shared_indices for i in range(len(line_hashes))])
    return pa.array(flags, pa.list_(pa.bool_()))


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS with ``right``, using Hirschberg's algorithm."""
    common = set(left) & set(right)
    positions = [i for i, item in enumerate(left) if item in common]
    left, right = [left[i] for i in positions], [
        item for item in right if item in common
    ]
    prefix_length = len(commonprefix([left, right]))
    if len(left) == 1 or prefix_length == min(len(left), len(right)):
        return positions[: max(prefix_length, 1)]
    mid = len(left) // 2
    split = np.argmax(
        _compute_lcs_lengths(left[:mid], right)
        + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    first_half = longest_common_subsequence(left[:mid], right[:split])
    second_half = longest_common_subsequence(left[mid:], right[split:])
    return [positions[i] for i in first_half] + [
        positions[mid + i] for i in second_half
    ]


def _compute_lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``.

    Uses the bit-parallel algorithm of Crochemore et al. (2001): each row of the dynamic programming
    table is one integer, with a bit set wherever the length does not increase. ``right`` is
    processed in chunks to bound the memory used by the bitmasks.
    """
    carries, increments = [0] * len(left), [False]
    for chunk in batched(right, _STRIP_LINES):
        width, masks = len(chunk), defaultdict(int)
        for i, item in enumerate(chunk):
            masks[item] |= 1 << i
        row_bits = all_ones = (1 << width) - 1
        for row, item in enumerate(left):
            matched = row_bits & masks.get(item, 0)
            total = row_bits + matched + carries[row]
            row_bits, carries[row] = (total & all_ones) | (
                row_bits - matched
            ), total >> width
        increments += [bit == "0" for bit in reversed(f"{row_bits:0{width}b}")]
    return np.cumsum(increments)
