"""Extract the main text of web pages by rules on their blocks, in two passes.

The first pass decides a block by what holds it (menus, notices, forms and the like are out)
and by its length, link density and share of stop words. Blocks too short to tell, such as
headings and one-line paragraphs, are left open; in the second pass they take the label of the
nearest decided neighbour.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have in is it not of on or that the this to was were which with "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "auf das dem den der die ein eine für ich im ist mit nicht sich sie und von zu "
    "al como con del el ella es las lo los más no o para pero por se su una y".split()
)
# Elements whose content is never page text.
UNSEEN = "script|style|noscript|template|svg|math|iframe|object|canvas|title|textarea|select|button"
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements, and words in a class, id or role, that hold anything but the article.
OUTSIDE = frozenset("nav footer aside form menu dialog header".split())
NEVER_OUTSIDE = frozenset(["", "html", "head", "body", "article", "main", "br", "img", "input", "hr", "meta", "link"])
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banners?|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|masthead|menus?|modal|"
    r"nav|navbar|navigation|newsletter|notices?|notifications?|overlay|popup|promos?|promoted|related|replies|reply|search|share|sharing|sidebar|signup|"
    r"skip|social|sponsored|sponsor|subscribe|toolbar|widgets?|contentinfo|complementary|alert)(?:$|[\s_-])", re.IGNORECASE)
# A quote counts only where a value begins, and one that never ends is an ordinary sign.
ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+"""
TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?:svg|math)\b{ATTRIBUTES}(?<=/)>|<({UNSEEN})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)|"""
                 rf"""<(/?)([a-zA-Z][a-zA-Z0-9]*)({ATTRIBUTES})(>|\Z)""", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")

LONG_WORDS = 12  # from which on a block's words tell whether it is prose
STOP_SHARE = 0.1
LINK_SHARE = 0.5


class Region:
    """An element that holds no article text by its kind or its name, and what is known of its content."""

    __slots__ = ("by_name", "depth", "name", "out", "outer", "prose", "wraps")

    def __init__(self, name: str, by_name: bool, outer: Region | None):
        self.name, self.by_name, self.outer = name, by_name, outer
        self.depth, self.prose, self.wraps = 1, 0, False


class Block:
    """A run of page text between block borders."""

    __slots__ = ("heading", "inside", "linked", "long", "prose", "region", "text")

    def __init__(self, text: str, linked: int, region: Region | None, inside: bool, heading: bool):
        self.text, self.linked, self.region, self.inside, self.heading = text, linked, region, inside, heading
        words = [] if linked > LINK_SHARE * len(text) or heading else WORD.findall(text.lower())
        self.long = len(words) >= LONG_WORDS
        self.prose = self.long and sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words)

    @property
    def out(self) -> bool:
        return self.region is not None and self.region.out

    def decide(self, any_language: bool) -> bool | None:
        """Main text or not, or None if the block is too short to tell."""
        if self.out or self.linked > LINK_SHARE * len(self.text):
            return False
        if not self.long:
            return None
        return True if self.prose or any_language else None if self.inside else False


def blocks(html: str) -> tuple[list[Block], list[Region]]:
    """The page's non-empty blocks in order, and the regions that they lie in."""
    found: list[Block] = []
    regions: list[Region] = []
    texts: list[str] = []
    linked = links = inside = 0
    heading = ""
    region: Region | None = None  # the innermost one

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            found.append(Block(text, linked, region, inside > 0, bool(heading)))
        texts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            texts.append(text)
            linked += len(text.strip()) * (links > 0)

    at = 0
    while tag := TAG.search(html, at):
        read(html[at : tag.start()])
        at = tag.end()
        name, ends = (tag[3] or "").lower(), tag[2] == "/"
        if name and not tag[5]:  # a tag without an end: what follows its first bracket, if any, is page text
            at = html.find(">", tag.start()) + 1
            if not at:
                read(html[tag.start() :])
                at = len(html)
                break
        if name == "a":
            links = 0 if ends else 1
        elif name == "br":
            texts.append(" ")
        if name in BLOCKS:
            close()
            links = 0
            heading = name if name[0] == "h" and name[1:].isdigit() and not ends else ""
            if region and region.name in ("p", "li") and not ends:
                region = region.outer  # these end where the next block begins
        if name in ("article", "main"):
            inside = max(0, inside + (-1 if ends else 1))
            around = region
            while around and not ends and not around.wraps:
                around.wraps, around = True, around.outer
        named = " ".join(a or b or c for a, b, c in NAMES.findall(tag[4])) if tag[4] and not ends else ""
        by_kind = name in OUTSIDE and not (name == "header" and inside)
        if not ends and name not in NEVER_OUTSIDE and (by_kind or (named and OUTSIDE_NAMES.search(named))):
            close()
            region = Region(name, not by_kind, region)
            regions.append(region)
        elif region and name == region.name:
            region.depth += -1 if ends else 1
            if not region.depth:
                region = region.outer
        elif region and name in BLOCKS:  # an outer region may end while an inner one was left open
            around = region.outer
            while around and around.name != name:
                around = around.outer
            if around:
                around.depth += -1 if ends else 1
                region = region if around.depth else around.outer
    read(html[at:])
    close()
    return found, regions


def judge_regions(found: list[Block], regions: list[Region]) -> None:
    """Set which regions are out: all but those named like one that wrap the article or most of the page's prose."""
    for block in found:
        if block.region:
            block.region.prose += len(block.text) * block.long
    for region in reversed(regions):
        if region.outer:
            region.outer.prose += region.prose
    prose, has_article = sum(len(b.text) for b in found if b.long), any(b.inside for b in found)
    for region in regions:
        wraps = region.wraps or (not has_article and region.prose > prose / 2)
        region.out = not (region.by_name and wraps) or (region.outer is not None and region.outer.out)


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty if there is none."""
    found, regions = blocks(html or "")
    judge_regions(found, regions)
    has_article = any(b.inside for b in found)
    # Without stop words the page is in another language, where length and links alone tell prose.
    any_language = not has_article and not any(b.prose for b in found)
    labels = [b.decide(any_language) for b in found]
    before, after = [None] * len(found), [None] * len(found)  # (distance, label) of the nearest decided block
    for order, near in ((range(len(found)), before), (reversed(range(len(found))), after)):
        last = None
        for i in order:
            if last is not None and found[last].inside != found[i].inside:
                last = None  # the border of the article is no neighbourhood
            near[i] = None if last is None else (abs(i - last), labels[last])
            if labels[i] is not None and not found[i].out:  # what is no page text says nothing about its neighbours
                last = i
    kept = []
    for i, block in enumerate(found):
        label = labels[i]
        if label is None:
            sides = [s for s in ((after[i],) if block.heading and after[i] else (after[i], before[i])) if s]
            label = min(sides, key=lambda s: s[0])[1] if sides else block.inside or not has_article
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(html: Column) -> Column:
    """Main text of each page; NULL counts as an empty page."""

    @F.arrow_udf("string")
    def main_texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return main_texts(html)
