"""Extract the main text of web pages using tag ratios (Weninger et al., "CETR", 2010).

The standard library's streaming parser splits a page into lines, one per text block, and each line
is scored by its text-to-tag ratio. The ratios are smoothed with a Gaussian kernel and clustered to
find a threshold. Lines that reach it are dense, and identify the page's content regions.

Tags, class names and landmarks are only hints: they weight the ratios rather than select content.
"""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aeromargin.llm.common.batches import sanitize_text, with_computed_columns

# HTML elements grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CELL_TAGS = {"td", "th"}
_CONTAINER_TAGS = set("article body div main td".split())
_BLOCK_TAGS = (
    set(
        "address blockquote caption center dd details dl dt fieldset figcaption figure hgroup hr "
        "html li ol p pre section summary table tbody tfoot th thead tr ul".split()
    )
    | _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | _CONTAINER_TAGS
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog foot footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share side sidebar social sponsor sponsored subscribe topbar widget".split()
)
# A class such as has-sidebar or tag-social describes the element's content, not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S*|\bcomments[-_](?:open|closed)\b"
    r"|\b(?:content|layout)[-_]sidebar[-_](?:left|right|wrap)\S*"
)
# Headings that introduce a non-article section.
_BOILERPLATE_HEADING = re.compile(
    r"(?:(?:\d+ |reader |user )?comments?|\d+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement)(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# The parser cannot handle oversized numeric character references or unknown marked sections.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{20,};?")
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")

# Line weights for definite and possible boilerplate, respectively.
_SURELY, _MAYBE = 0.01, 0.3
# Keywords of at least this length also match as a prefix, as in "commentlist".
_BOILERPLATE_STEMS = tuple(name for name in _BOILERPLATE_NAMES if len(name) >= 6)
# Minimum fraction of the page's text in a page wrapper; the second applies if it has the headline.
_WRAPPER_SHARE, _HEADED_SHARE = 0.8, 0.3
# The tags of a block and one wrapper are not penalized. Ratios are capped at a long paragraph's.
_FREE_TAGS, _TOP_RATIO = 4, 100.0
# Article header lines below this fraction of the threshold are bylines rather than lead paragraphs.
_LEAD_FRACTION = 0.25


@dataclass(slots=True, eq=False)
class Region:
    """An element that groups lines. ``weight`` is the minimum ``hint`` of it and its ancestors."""

    tag: str = ""
    parent: "Region | None" = None
    hint: float = 1.0
    names: tuple = ()
    weight: float = 1.0
    chars: int = 0
    has_blocks: bool = False
    has_headline: bool = False


@dataclass(slots=True)
class Line:
    """A text block. ``own_chars`` excludes link text; ``landmark`` is article, main or empty."""

    text: str
    own_chars: int
    tags: int
    block: str
    landmark: str
    in_header: bool
    region: Region


@dataclass(slots=True)
class _OpenElement:
    """An open element and the state inherited from its ancestors."""

    region: Region
    tag: str = ""
    block: str = ""
    landmark: str = ""
    lines_before: int = 0
    in_header: bool = False
    in_code: bool = False
    linked: bool = False
    unseen: bool = False


def extract_main_text(
    pages: DataFrame, html: str = "html", smoothing: float = 1.0
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null pages and
    pages with no content produce an empty string. Malformed HTML is parsed on a best-effort basis.
    ``smoothing`` is the standard deviation of the Gaussian kernel, in lines.
    """

    def extract_batch(sources: pa.Array) -> dict:
        return {
            "text": [
                extract_page_text(source, smoothing) for source in sources.to_pylist()
            ]
        }

    return with_computed_columns(
        pages, [sanitize_text(html)], "text string", extract_batch
    )


def extract_page_text(html: str, smoothing: float = 1.0) -> str:
    """Extract the main text of a single page.

    Excludes low-density regions before and after the content, low-density boilerplate within it,
    link lists, and the article's byline.
    """
    lines = parse_lines(html)
    if not any(line.own_chars and line.region.weight > _SURELY for line in lines):
        return ""
    weights = line_weights(lines)
    ratios = weights * tag_ratios(lines)
    # Weight both before and after smoothing so density does not spread into or out of boilerplate.
    smoothed = weights * gaussian_smooth(ratios, smoothing)
    threshold = cluster_threshold(smoothed)
    dense_mask = np.maximum(smoothed, weights * ratios) >= threshold
    content_lines = content(lines, dense_mask, ratios >= _LEAD_FRACTION * threshold)
    return "\n\n".join(line.text for line in content_lines)


def parse_lines(html: str) -> list[Line]:
    """Parse a page into visible text blocks, each assigned to the region used to score it."""
    parser = _LineParser()
    parser.feed(_MARKED_SECTION.sub("<!", _OVERSIZED_CHAR_REF.sub("\ufffd", html)))
    parser.close()
    page, *regions = parser.regions
    for region in reversed(regions):
        region.parent.chars += region.chars
        region.parent.has_headline |= region.has_headline
    scoring_regions = {page: page}
    for region in regions:
        if _is_wrapper(region, page):
            region.hint = 1.0
        region.weight = min(region.hint, region.parent.weight)
        # Merge sections into their parent, and treat single-line containers as paragraphs.
        should_merge = region.hint == 1 and (
            region.tag not in _CONTAINER_TAGS or not region.has_blocks
        )
        scoring_regions[region] = (
            scoring_regions[region.parent] if should_merge else region
        )
    for line in parser.lines:
        line.region = scoring_regions[line.region]
    return parser.lines


def tag_ratios(lines: list[Line]) -> np.ndarray:
    """Compute each line's ratio of non-link characters to tags."""
    ratios = [line.own_chars / max(line.tags, _FREE_TAGS) for line in lines]
    return np.minimum(ratios, _TOP_RATIO)


def line_weights(lines: list[Line]) -> np.ndarray:
    """Compute line weights from hints. More text inside a landmark lowers weights outside it."""
    weights = np.array([line.region.weight for line in lines])
    chars = np.array([line.own_chars for line in lines])
    for landmarks in (["article"], ["article", "main"]):
        outside = np.array([line.landmark not in landmarks for line in lines])
        if any(line.landmark == landmarks[-1] for line in lines):
            weights[outside] *= (weights * chars)[outside].sum() / (
                weights * chars
            ).sum()
    return weights


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel truncated at three standard deviations."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / (sigma or 1)) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum, using exact 2-means with the lower centroid set to 0."""
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1))
    ]


def content(
    lines: list[Line], dense_mask: np.ndarray, lead_mask: np.ndarray
) -> list[Line]:
    """Select content by expanding dense lines to their regions, keeping headings and short blocks.

    A region is selected if most of its text is dense, or if it has the most dense text on the page.
    Within an article, its siblings with the same tag, class and presence of an id are also selected.
    """
    total_chars, dense_chars = Counter(), Counter()
    for line, is_dense in zip(lines, dense_mask):
        if line.own_chars:
            total_chars[line.region] += line.own_chars
            dense_chars[line.region] += line.own_chars * bool(is_dense)
    main_region = max(
        dense_chars, key=lambda r: (dense_chars[r], r.weight, total_chars[r])
    )
    selected = {main_region} | {
        r for r in total_chars if 2 * dense_chars[r] > total_chars[r]
    }
    signatures = {(r.parent, r.tag, r.names) for r in selected if r.tag != "article"}
    article_regions = {
        line.region for line in lines if line.landmark == "article" and line.own_chars
    }
    selected |= {
        r
        for r in article_regions
        if r.hint == 1 and (r.parent, r.tag, r.names) in signatures
    }
    selected_indices = [i for i, line in enumerate(lines) if line.region in selected]
    first = selected_indices[0]
    last = selected_indices[-1]

    def is_content(i: int) -> bool:
        line = lines[i]
        if line.region not in selected and line.region.weight < main_region.weight:
            return False
        if line.block in _HEADING_TAGS:
            return True
        if line.own_chars:
            return lead_mask[i] or not line.in_header
        cells = [
            neighbor
            for neighbor in lines[max(i - 1, 0) : i + 2]
            if neighbor.block in _CELL_TAGS
        ]
        return (
            dense_mask[i]
            or line.block in _CELL_TAGS
            and any(cell.own_chars for cell in cells)
        )

    span = range(_find_content_start(lines, first, last, is_content), last + 1)
    return [lines[i] for i in span if is_content(i)]


def _find_content_start(
    lines: list[Line], first: int, last: int, is_content: Callable[[int], bool]
) -> int:
    """Return the start index, extended back to the headline if only content lies in between."""
    if any(line.block == "h1" for line in lines[first : last + 1]):
        return first
    for i in range(first - 1, -1, -1):
        if not is_content(i) or lines[i].landmark != lines[first].landmark:
            break
        if lines[i].block == "h1":
            return i
        if lines[i].block in _HEADING_TAGS and i + 1 == first:
            first = i
    return first


def _is_wrapper(region: Region, page: Region) -> bool:
    """Check whether an element wraps the page, regardless of name. Some frameworks use a form."""
    if region.tag in _BOILERPLATE_TAGS and region.tag != "form":
        return False
    if region.has_headline and region.chars >= _HEADED_SHARE * page.chars:
        return True
    is_ambiguous = region.hint == _MAYBE or region.tag == "form"
    return is_ambiguous and region.chars >= _WRAPPER_SHARE * page.chars


class _LineParser(HTMLParser):
    """Convert parser events into lines using a stack of open elements, without building a DOM."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.regions = [Region()]
        self._open = [_OpenElement(self.regions[0])]
        self._open_tags = Counter()
        self._parts = []
        self._own_chars = 0
        self._tags = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_line()
        if tag in _BLOCK_TAGS:
            while self._open[-1].block == "p" or self._open[
                -1
            ].block in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave(self._open[-1].block)
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._open.append(self._enter(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        num_chars = len(data.strip())
        if not element.unseen:
            self._parts.append(data)
            self._own_chars += 0 if element.linked else num_chars
            self._after_break &= not num_chars

    def close(self) -> None:
        """Discard unterminated trailing markup, which the base parser would slowly emit as text."""
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_line()

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> _OpenElement:
        element = replace(self._open[-1], tag=tag, lines_before=len(self.lines))
        hint = _attribute_weight(tag, attrs) if attrs and not element.in_code else 1.0
        if tag == "header" and element.landmark:
            element.in_header, hint = True, 1.0
        elif tag in _BOILERPLATE_TAGS:
            hint = _SURELY
        if tag in _BLOCK_TAGS:
            element.block, element.region.has_blocks = tag, True
            if tag in _CONTAINER_TAGS or tag == "section" or hint < 1:
                element.region = Region(
                    tag, element.region, hint, (attrs.get("class"), "id" in attrs)
                )
                self.regions.append(element.region)
        if tag == "article":
            element.landmark = tag
        elif tag == "main" or attrs.get("role") == "main":
            element.landmark = element.landmark or "main"
        element.in_code |= tag in ("code", "pre")
        element.linked |= tag == "a" and "href" in attrs
        is_inline_boilerplate = hint == _SURELY and tag not in _BLOCK_TAGS
        element.unseen |= (
            tag in _INVISIBLE_TAGS or is_inline_boilerplate or _is_hidden(attrs)
        )
        return element

    def _leave(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        element = self._open[-1]
        if text:
            if element.block in _HEADING_TAGS - {
                "h1"
            } and _BOILERPLATE_HEADING.fullmatch(text):
                self._disown_section()
            region = element.region
            region.has_blocks |= region.chars > 0
            region.has_headline |= element.block == "h1"
            region.chars += self._own_chars
            context = element.block, element.landmark, element.in_header, region
            self.lines.append(Line(text, self._own_chars, self._tags, *context))
            self._tags = 0
        self._parts, self._own_chars, self._after_break = [], 0, False

    def _disown_section(self) -> None:
        """Mark the enclosing section or div as boilerplate if the current line is its first."""
        for element in reversed(self._open):
            if element.lines_before < len(self.lines):
                return
            if element.tag in ("section", "div"):
                element.region.hint = _SURELY
                return


def _attribute_weight(tag: str, attrs: dict[str, str | None]) -> float:
    """Compute an element's weight from its class, id and role attributes.

    A name consisting only of boilerplate keywords is definite boilerplate. A mixed name, such as
    side-effects, is ambiguous because it could describe a topic or a layout.
    """
    if tag in ("html", "body", "main"):
        return 1.0
    # Heading and section ids are usually generated from the heading text, so they are unreliable.
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    hint = 1.0
    for key in keys:
        for name in _DESCRIPTIVE_CLASS.sub("", attrs.get(key) or "").split():
            words = [
                word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(name)
            ]
            matches = [word in _BOILERPLATE_NAMES for word in words if word]
            if matches and all(matches):
                return _SURELY
            is_partial_match = any(matches) or any(
                word.startswith(_BOILERPLATE_STEMS) for word in words
            )
            if is_partial_match and (tag, key) != ("section", "id"):
                hint = _MAYBE
    return hint


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(
        attrs and _HIDDEN_STYLE.search(attrs.get("style") or "")
    )
