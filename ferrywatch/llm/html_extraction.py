"""Main-text extraction using tag-path ratios.

An article's blocks share a few tag paths with long, punctuated text, while boilerplate is spread over
many paths with short or linked text. Each page is therefore scored by path, in four steps:

1. Aggregate text length and punctuation per path.
2. Smooth the statistics within each section, so that headings and lists stay with their paragraphs.
3. Combine the ratios into one score and propagate it to parent and child sections.
4. Keep the blocks of every path that reaches a fraction of the page's top score, plus their headings.

Semantic markup is used as a prior, which distinguishes a one-line article from a one-line advert.
Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.llm.page_paths import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    TagPath,
    parse_page,
)
from ferrywatch.llm.tasks import Columns, map_blocks

THRESHOLD = 0.25

_PUNCTUATION = re.compile(r"[.,;:!?…、。，；：！？،؟।]")
_NEIGHBOUR_SHARE = 0.4
_MAX_LINK_DENSITY = 0.6
_PRIORS = {"article": 100.0, "main": 10.0}
_HEADLINE_PRIOR = 8.0


@dataclass(slots=True)
class _Tally:
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    blocks: int = 0

    def add(self, other: "_Tally") -> None:
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.punctuation += other.punctuation
        self.blocks += other.blocks

    def fused_ratio(self) -> float:
        """Return non-link text per block times punctuation per block, weighted by the block count."""
        return (self.chars - self.link_chars) * (self.punctuation + 1) / self.blocks


def _collect_path_stats(blocks: list[TextBlock]) -> dict[TagPath, _Tally]:
    path_stats: dict[TagPath, _Tally] = defaultdict(_Tally)
    for block in blocks:
        path_stats[block.path].add(
            _Tally(
                len(block.text),
                block.link_chars,
                len(_PUNCTUATION.findall(block.text)),
                1,
            )
        )
    return dict(path_stats)


def _find_page_wrappers(
    paths: list[TagPath], path_stats: dict[TagPath, _Tally]
) -> set[TagPath]:
    """Find containers that wrap an ``h1`` or ``main`` and most of the candidate text, even if named like boilerplate."""
    subtree_chars = {
        path: (
            path_stats[path].chars - path_stats[path].link_chars
            if path in path_stats
            else 0
        )
        for path in paths
    }
    landmarks = {path for path in paths if path.tag in ("h1", "main")}
    for path in reversed(paths[1:]):
        if path in landmarks or not path.furniture:
            subtree_chars[path.parent] += subtree_chars[path]
        if path in landmarks:
            landmarks.add(path.parent)
    return {
        path
        for path in landmarks
        if path.tag in CONTAINER_TAGS
        and 2 * subtree_chars[path] > subtree_chars[paths[0]]
    }


def _assign_sections(
    paths: list[TagPath], wrappers: set[TagPath]
) -> tuple[dict[TagPath, TagPath], dict[TagPath, float]]:
    """Return the section of every path not marked as boilerplate, and each section's prior.

    A section is the nearest container or layout cell; an article and its descendants form one section.
    Nested articles are treated as comments. Repeated articles are treated as a listing and get no boost.
    """
    root = paths[0]
    layout_cells = {
        path.parent
        for path in paths
        if path.tag in ("p", "h1", "table") and path.parent.tag == "td"
    }
    section_by_path = {root: root}
    priors = {root: 1.0}
    header_paths = set()
    for path in paths[1:]:
        parent_section = section_by_path.get(path.parent)
        if (
            parent_section is None
            or path.furniture
            and path not in wrappers
            or path.tag == parent_section.tag == "article"
        ):
            continue
        # Drop a page-level header entirely; a header inside <article> or <main> keeps its headings.
        if path.tag == "header" and priors[parent_section] == 1.0:
            continue
        if path.tag in ("header", "hgroup") or path.parent in header_paths:
            header_paths.add(path)
        if parent_section.tag != "article" and (
            path.tag in CONTAINER_TAGS or path in layout_cells
        ):
            tag_prior = _PRIORS.get(path.tag, 1.0) if path.elements == 1 else 1.0
            section_by_path[path], priors[path] = (
                path,
                priors[parent_section] * tag_prior,
            )
        else:
            section_by_path[path] = parent_section
    return {
        path: section_by_path[path]
        for path in section_by_path
        if path not in header_paths or path.tag in HEADING_TAGS
    }, priors


def _score_paths(
    paths: list[TagPath], path_stats: dict[TagPath, _Tally]
) -> dict[TagPath, float]:
    section_by_path, priors = _assign_sections(
        paths, _find_page_wrappers(paths, path_stats)
    )
    candidate_paths = [
        path
        for path, stats in path_stats.items()
        if path in section_by_path
        and (path.tag == "h1" or stats.link_chars <= _MAX_LINK_DENSITY * stats.chars)
    ]
    section_stats: dict[TagPath, _Tally] = defaultdict(_Tally)
    for path in candidate_paths:
        section_stats[section_by_path[path]].add(path_stats[path])
    section_edges = [
        (child, section_by_path.get(child.parent, paths[0])) for child in priors
    ]
    section_edges = [
        (child, parent) for child, parent in section_edges if parent is not paths[0]
    ]
    headline_sections = {
        section_by_path[path] for path in candidate_paths if path.tag == "h1"
    }
    headline_sections.update(
        child for child, parent in section_edges if parent in headline_sections
    )
    priors |= {
        section: priors[section] * _HEADLINE_PRIOR for section in headline_sections
    }

    # Comments and teasers repeat their container, so normalise each section's score by its element count.
    scores = dict.fromkeys(priors, 0.0)
    scores |= {
        section: priors[section] * stats.fused_ratio() / section.elements
        for section, stats in section_stats.items()
    }
    for source, target in [
        *reversed(section_edges),
        *((parent, child) for child, parent in section_edges),
    ]:
        scores[target] = max(scores[target], _NEIGHBOUR_SHARE * scores[source])
    return {path: scores[section_by_path[path]] for path in candidate_paths}


def extract_page_text(markup: str | None, threshold: float = THRESHOLD) -> str:
    """Return a page's content blocks in document order, one per line."""
    paths, blocks = parse_page(markup or "")
    scores = _score_paths(paths, _collect_path_stats(blocks))
    min_score = threshold * max(scores.values(), default=0.0)
    content_paths = {path for path, score in scores.items() if score >= min_score > 0}
    preceding_paths = {
        block.path
        for block, next_block in pairwise(blocks)
        if next_block.path in content_paths
    }
    content_paths |= {
        path for path in preceding_paths if path.tag in HEADING_TAGS and path in scores
    }
    return "\n".join(block.text for block in blocks if block.path in content_paths)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Remove boilerplate from each page, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and
    blocks are joined with newlines. A null, empty or boilerplate-only page yields an empty string.
    Malformed HTML is parsed on a best-effort basis, with no length or depth limit. Tied paths are all kept.
    All rows are preserved, including duplicates and those with a null id or URL. Other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(markup, threshold) for markup in batch["text"].to_pylist()
        ]
        return batch["page_id"], batch["url"], texts, [len(text) for text in texts]

    input_df = pages.select(
        F.col("page_id").cast("long"), "url", F.make_valid_utf8("html").alias("text")
    )
    return map_blocks(
        input_df, extract_batch, "page_id long, url string, text string, n_chars long"
    )
