"""Extract the main text of a web page using line-block text density.

Markup is stripped so that each block becomes one line, with blank lines at container boundaries.
Text density is the sum of line lengths over a sliding window. Content starts where the density
rises sharply and ends where it drops to zero; the text from the first content span through the
last is kept.

Markup is only used to weight lines. Links have zero weight, as does text outside the article if the
page marks one up, and elements labeled as menus, ads or comments are removed. A marked-up article
with any content span is kept across its zero-density gaps, such as lists of links.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from tickladder.llm.batches import with_batch_columns
from tickladder.llm.html_lines import Line, Region, strip_markup, text_length

_COMMENTS_HEADING = re.compile(
    r"\d* ?(?:reader )?(?:comments?|comentarios|commentaires|kommentare|leave a reply)[ :(\d)]*",
    re.IGNORECASE,
)
_READER_COMMENTS_HINT = re.compile(r"\d|reader|reply", re.IGNORECASE)


@dataclass(frozen=True)
class LineBlockSettings:
    """Thresholds for classifying a span of lines as content.

    A span must have at least `min_share` of the largest span's text length, and its density must
    reach the lower of `min_surge` and `min_share` of the page's peak. The largest span and the one
    starting with the title always qualify, so short articles are not dropped. Spans before the
    title never qualify.
    """

    window: int = 3
    min_surge: int = 80
    min_share: float = 0.4


def extract_main_text(
    pages: DataFrame, settings: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Add `text`, the article extracted from `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null pages and pages with only links and boilerplate produce an empty string.
    """
    return with_batch_columns(
        pages,
        "text string, n_chars bigint",
        partial(_extract_text_batch, settings),
        ("html",),
    )


def extract_page_text(
    page: str, settings: LineBlockSettings = LineBlockSettings()
) -> str:
    """Extract one page's main text, retrying with forms kept since some sites wrap pages in one."""
    if text := _extract_dense_text(strip_markup(page, settings.window), settings):
        return text
    lines = strip_markup(page, settings.window, keep_forms=True)
    has_paragraphs = sum(line.length >= settings.min_surge for line in lines) > 1
    return _extract_dense_text(lines, settings) if has_paragraphs else ""


def _extract_text_batch(settings: LineBlockSettings, pages: pa.Array) -> list:
    raw_pages = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
    texts = [
        extract_page_text(page.decode(errors="replace"), settings) for page in raw_pages
    ]
    return [texts, [len(text) for text in texts]]


def _extract_dense_text(lines: list[Line], settings: LineBlockSettings) -> str:
    lines = _remove_comments(lines, settings)
    region = _select_content_region(lines)
    weights = [line.length * (line.region >= region) for line in lines]
    densities = [
        sum(weights[start : start + settings.window]) for start in range(len(lines))
    ]
    spans = list(_find_dense_spans(densities, weights))
    title_span = next((span for span in spans if _starts_with_title(lines[span])), None)
    spans = spans[spans.index(title_span) :] if title_span else spans
    max_size = max((sum(weights[span]) for span in spans), default=0)
    min_density = min(
        settings.min_surge, settings.min_share * max(densities, default=0)
    )

    def is_content(span: slice) -> bool:
        size = sum(weights[span])
        meets_thresholds = (
            max(densities[span]) >= min_density
            and size >= settings.min_share * max_size
        )
        return meets_thresholds or size == max_size or span == title_span

    if not (content_spans := [*filter(is_content, spans)]):
        return ""
    if region == Region.ARTICLE:
        content_spans = _find_same_article_spans(lines, spans, content_spans)
    start = content_spans[0].start
    while (
        start
        and not title_span
        and (lines[start - 1].heading or not lines[start - 1].text)
    ):
        start -= 1
    selected = (
        line for line in lines[start : content_spans[-1].stop] if line.region >= region
    )
    return "\n\n".join(
        line.text for line in selected if line.length or line.region == Region.ARTICLE
    )


def _find_dense_spans(densities: list[int], weights: list[int]) -> Iterator[slice]:
    """Yield each run of nonzero density, starting at its first line with nonzero weight."""
    start = 0
    for has_text, group in groupby(densities, bool):
        stop = start + len(list(group))
        if has_text:
            yield slice(next(i for i in range(start, stop) if weights[i]), stop)
        start = stop


def _find_same_article_spans(
    lines: list[Line], spans: list[slice], content_spans: list[slice]
) -> list[slice]:
    """Return all spans in the same article as a content span, regardless of their density.

    Articles are delimited by blank lines.
    """
    article_ids = list(accumulate(line.region != Region.ARTICLE for line in lines))
    selected_ids = {article_ids[span.start] for span in content_spans}
    return [span for span in spans if article_ids[span.start] in selected_ids]


def _select_content_region(lines: list[Line]) -> Region:
    """Return the narrowest region with the title or over 20% of the text, to exclude teasers."""
    total = text_length(lines)
    for region in (Region.ARTICLE, Region.MAIN):
        region_lines = [line for line in lines if line.region >= region and line.length]
        if (
            any(line.heading == 1 for line in region_lines)
            or 5 * text_length(region_lines) > total
        ):
            return region
    return Region.PAGE


def _starts_with_title(lines: list[Line]) -> bool:
    return lines[0].heading == 1 and any(
        line.length and not line.heading for line in lines
    )


def _remove_comments(lines: list[Line], settings: LineBlockSettings) -> list[Line]:
    """Remove reader comments. Headings before the title are skipped, as they belong to sidebars.

    Comments run to the end of the page unless the surrounding text resumes under a heading of the
    same or higher rank. A plain "Comments" section within the text counts as part of the article if
    the text resumes this way, or if it is in a marked-up article and has at least `min_surge`
    characters.
    """
    title_index = next(
        (i for i, line in enumerate(lines) if line.heading == 1 and line.length), 0
    )
    result, index = lines[:title_index], title_index
    while index < len(lines):
        line, section = lines[index], []
        if _is_comments_heading(line):
            if not (index and lines[index - 1].text):
                break
            section = _get_section_lines(lines, index)
            end = index + 1 + len(section)
            has_next_section = (
                end < len(lines)
                and lines[end].heading
                and not _is_comments_heading(lines[end])
            )
            is_long = (
                line.region == Region.ARTICLE
                and text_length(section) >= settings.min_surge
            )
            if (has_next_section or is_long) and not _READER_COMMENTS_HINT.search(
                line.text
            ):
                result += [line, *section]
            elif not has_next_section:
                break
        else:
            result.append(line)
        index += 1 + len(section)
    return result


def _get_section_lines(lines: list[Line], heading_index: int) -> list[Line]:
    """Return the lines under a heading.

    Stop at a container boundary, a heading of the same or higher rank, or a comments heading.
    """

    def is_in_section(line: Line) -> bool:
        starts_next_section = 0 < line.heading <= lines[heading_index].heading
        return (
            bool(line.text)
            and not starts_next_section
            and not _is_comments_heading(line)
        )

    return [
        *takewhile(
            is_in_section, (lines[i] for i in range(heading_index + 1, len(lines)))
        )
    ]


def _is_comments_heading(line: Line) -> bool:
    return line.heading > 1 and bool(_COMMENTS_HEADING.fullmatch(line.text))
