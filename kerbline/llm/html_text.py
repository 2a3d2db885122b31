"""Main text extraction from web pages using the line-block distribution algorithm.

Stripping the markup leaves one line per text block, and blank lines where a container starts or ends.
Summing line lengths over a sliding window gives a text density that rises sharply where an article begins and
drops to zero where it ends. The text between those points is extracted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kerbline.llm.columns import text_or_empty
from kerbline.llm.markup import Line, strip_markup
from kerbline.llm.tasks import configure_executors

# Length multipliers for text marked up as an article and for a region that contains the page's headline.
_ARTICLE_WEIGHT, _HEADLINE_WEIGHT = 8, 3


def extract_main_text(
    pages: DataFrame, window: int = 3, density_threshold: int = 80
) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, as blocks in page order separated by blank lines.

    Text is dense where ``window`` lines hold at least ``density_threshold`` characters, or at the peak density on
    a page that never reaches the threshold. Character references are decoded and whitespace within a block is
    collapsed to one space. A null page, or one with only boilerplate such as menus, notices and forms, yields
    empty text. Malformed HTML is parsed on a best-effort basis.
    """
    configure_executors(pages.sparkSession)

    @arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page.as_py(), window, density_threshold)
                for page in markup
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract(text_or_empty("html")))


class TextRegion(NamedTuple):
    """The lines of text between two points where the text density drops to zero."""

    lines: list[Line]
    surges: bool

    @property
    def has_headline(self) -> bool:
        return any(line.is_headline for line in self.lines)

    @property
    def weight(self) -> int:
        weighted_length = sum(
            len(line.text) * (_ARTICLE_WEIGHT if line.in_article else 1)
            for line in self.lines
        )
        return weighted_length * (_HEADLINE_WEIGHT if self.has_headline else 1)


def extract_page_text(markup: str, window: int = 3, density_threshold: int = 80) -> str:
    """Extract the main text of a single page.

    An element that wraps the whole page may have a name that suggests boilerplate. A page that appears empty is
    therefore parsed again without name-based filtering, keeping only the text under its headline.
    """
    regions = find_text_regions(strip_markup(markup), window, density_threshold)
    if not regions:
        fallback_regions = find_text_regions(
            strip_markup(markup, trust_names=False), window, density_threshold
        )
        regions = [
            region
            for region in fallback_regions
            if region.has_headline and len(region.lines) > 1
        ]
    return "\n\n".join(
        line.text
        for region in _select_article_regions(regions)
        for line in region.lines
    )


def _select_article_regions(regions: Sequence[TextRegion]) -> list[TextRegion]:
    """Select the regions that share a container with the highest-weighted dense region.

    The selection runs from the first dense region to the last, because adverts can split an article.
    """
    best_region = max(
        (region for region in regions if region.surges),
        key=lambda region: region.weight,
        default=None,
    )
    if best_region is None:
        return []
    containers = {line.place for line in best_region.lines}
    related_regions = [
        region
        for region in regions
        if any(line.place in containers for line in region.lines)
    ]
    dense_indices = [
        index for index, region in enumerate(related_regions) if region.surges
    ]
    return related_regions[dense_indices[0] : dense_indices[-1] + 1]


def window_text_lengths(lines: Sequence[Line], window: int) -> list[int]:
    """Return the total text length of the window that starts at each line."""
    prefix_sums = list(accumulate((len(line.text) for line in lines), initial=0))
    return [
        prefix_sums[min(start + window, len(lines))] - prefix_sums[start]
        for start in range(len(lines))
    ]


def find_text_regions(
    lines: Sequence[Line], window: int, density_threshold: int
) -> list[TextRegion]:
    """Split lines into regions at zero density and article boundaries, merging a lone headline into the next region."""
    densities = window_text_lengths(lines, window)
    effective_threshold = min(density_threshold, max(densities, default=0))
    regions: list[TextRegion] = []
    for _, run in groupby(zip(densities, lines), lambda pair: pair[0] > 0):
        run_densities, run_lines = zip(*run)
        is_dense = max(run_densities) >= effective_threshold
        for in_article, region_lines in groupby(
            (line for line in run_lines if line.text), lambda line: line.in_article
        ):
            previous_lines = regions[-1].lines if regions else []
            follows_headline = (
                len(previous_lines) == 1
                and previous_lines[0].is_headline
                and previous_lines[0].in_article == in_article
            )
            regions.append(
                TextRegion(
                    [*(regions.pop().lines if follows_headline else []), *region_lines],
                    is_dense or in_article,
                )
            )
    return regions
