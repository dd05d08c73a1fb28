"""Extract the main text of web pages by tag-path ratios.

A page is read as blocks of text, each under its path of open elements (html/body/article/p).
Article text gathers much text and punctuation on few paths; menus spread little text over
many elements. Both are averaged per path, smoothed along the page and multiplied; the paths
above the page's threshold show where the article is. The element around it, widened as far as what
it adds is text too, gives the blocks of the main text.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.llm.rows import append
from helpdesk_lake.session import Inputs

#: Elements whose content is no readable text.
HIDDEN = "script|style|noscript|template|title|textarea|select|svg|iframe"
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are part of the text around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Page furniture, by element name and by a word of its class, id or role; with-sidebar and the like describe a layout.
FURNITURE = frozenset("head nav footer aside button dialog menu".split())
FURNITURE_WORDS = re.compile(
    r"(?<![a-z])(?<!\bno-)(?<!\bhas-)(?<!\bwith-)(?<!\bwithout-)(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo|banner|cookies?|consent|notices?|popup|modal|"
    r"nav|navbar|navigation|menus?|breadcrumbs?|sidebar|footer|header|masthead|comments?|disqus|respond|replies|"
    r"share|social|related|newsletter|subscribe|search|complementary|contentinfo)(?![a-z])", re.I)
#: Headers of a text rather than of the site.
TITLE_WORDS = re.compile(r"(?<![a-z])(?:entry|post|article|content|story)[-_]+header(?![a-z])", re.I)
HEADER_WORDS = re.compile(r"(?<![a-z])header(?![a-z])", re.I)
#: Elements that hold text, however short, and the characters from which a block with punctuation is text anywhere.
TEXT = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figcaption".split())
SENTENCE = 40
#: What a marked part of an article may not be, however much it reads like text.
FOREIGN_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo|banner|cookies?|consent|notices?|popup|modal|"
    r"comments?|disqus|respond|replies|newsletter|subscribe)(?![a-z])", re.I)
#: A closing line of the site rather than of a text.
IMPRINT = re.compile(r"(?:©|\(c\)|copyright\b)", re.I)
#: Open elements that are told apart; deeper ones count as text of the last.
DEEPEST = 128
#: Elements that end where one of the same group begins.
SIBLINGS = {name: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for name in group}

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b[^<>]*+>.*?(?:</(?P=hidden)\s*>|\Z)|<[!?][^<>]*+>|"
    r"<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<rest>(?:"
    r"=\s*\"(?:[^\"<]|<(?!/?[a-z][^\"<>]*>))*+\"|=\s*'(?:[^'<]|<(?!/?[a-z][^'<>]*>))*+'|[^<>])*+)>", re.I | re.S)
_MARKS = re.compile(r"(?:\b(?:class|id|role)\s*=\s*)(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?、。，]")


def blocks(page: str) -> list[tuple[tuple[str, ...], bool, str]]:
    """The page's blocks in order: path of element names, whether it is furniture, and clean text."""
    # Open elements: name, whether furniture by name, and the marked elements around them by number.
    found, stack, pieces, at, marked, titled, parts, deeper = [], [], [], 0, 0, set(), set(), 0

    def flush() -> None:
        if text := " ".join(html.unescape("".join(pieces)).split()):
            _, furniture, marks = stack[-1] if stack else ("", False, ())
            found.append((tuple(n for n, _, _ in stack), furniture, marks, text))
        pieces.clear()

    for tag in _TAG.finditer(page):
        pieces.append(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            pieces.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        flush()
        if deeper and name not in VOID:
            deeper += -1 if tag["end"] else 1
        elif tag["end"]:
            if any(name == n for n, _, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID:
            if stack and (stack[-1][0] == "p" or stack[-1][0] in SIBLINGS.get(name, ())):
                stack.pop()
            if len(stack) == DEEPEST:
                deeper = 1
                continue
            inside = any(n in ("article", "main") for n, _, _ in stack)
            _, furniture, marks = stack[-1] if stack else ("", False, ())
            furniture = furniture or name in FURNITURE or (name == "header" and not inside)
            if name in ("article", "main"):
                marks = marks if inside else ()
            elif name not in ("html", "body") and (name == "form" or _is_marked(tag["rest"], inside)):
                if inside and name != "form" and not any(FOREIGN_WORDS.search(v) for v in _MARKS.findall(tag["rest"])):
                    parts.add(marked)
                marks, marked = (*marks, marked), marked + 1
            if name in ("h1", "main"):
                titled.update(marks)
            stack.append((name, furniture, marks))
    pieces.append(page[at:])
    flush()
    cleared = _cleared(found, titled) | _readable(found, parts)
    return [(path, furniture or not cleared.issuperset(marks), text) for path, furniture, marks, text in found]


def _is_marked(attributes: str, inside: bool) -> bool:
    """Whether class, id or role name page furniture; a header inside an article belongs to it."""
    ignored = HEADER_WORDS if inside else TITLE_WORDS
    return any(FURNITURE_WORDS.search(ignored.sub(" ", value)) for value in _MARKS.findall(attributes))


def _is_text(path: tuple[str, ...], text: str) -> bool:
    return bool(path) and path[-1] in TEXT or len(text) >= SENTENCE and bool(_PUNCTUATION.search(text))


def _cleared(found: list[tuple[tuple[str, ...], bool, tuple[int, ...], str]], titled: set[int]) -> set[int]:
    """Marked elements that are no furniture: they hold most of the page's text, and its title or all of the text."""
    texts = [(marks, len(text)) for path, furniture, marks, text in found if not furniture and _is_text(path, text)]
    held: dict[int, int] = {}
    for marks, size in texts:
        for mark in marks:
            held[mark] = held.get(mark, 0) + size
    total, cleared = sum(size for _, size in texts), set()
    for mark in sorted(m for m, size in held.items() if 2 * size > total):  # outer elements first
        if mark in titled or not any(cleared.issuperset(marks) for marks, _ in texts):
            cleared.add(mark)
    return cleared


def _readable(found: list[tuple[tuple[str, ...], bool, tuple[int, ...], str]], parts: set[int]) -> set[int]:
    """Those of the given marked parts of an article that are text for the most part."""
    balance = dict.fromkeys(parts, 0)
    for path, _, marks, text in found:
        for mark in parts.intersection(marks) if parts else ():
            balance[mark] += len(text) if _is_text(path, text) else -len(text)
    return {mark for mark, more in balance.items() if more > 0}


def content_container(found: list[tuple[tuple[str, ...], bool, str]]) -> tuple[str, ...]:
    """Path of the element that holds the blocks with high tag-path ratios and the text around them."""
    totals: dict[tuple[str, ...], list[float]] = {}
    for path, furniture, text in found:
        entry = totals.setdefault(path, [0, 0.0, 0.0])
        entry[0] += 1
        if not furniture:
            entry[1] += len(text)
            entry[2] += len(_PUNCTUATION.findall(text))
    length = _smooth([t / n for n, t, _ in totals.values()])
    marks = _smooth([(p + (t > 0)) / n for n, t, p in totals.values()])
    fused = {path: a * b if totals[path][1] else 0.0 for path, a, b in zip(totals, length, marks, strict=True)}
    mean = sum(fused.values()) / len(fused)
    spread = (sum((v - mean) ** 2 for v in fused.values()) / len(fused)) ** 0.5
    chosen = [path[:-1] for path, v in fused.items() if v > 0 and v >= min(spread, max(fused.values()))]
    common = min(chosen, key=len)
    while any(path[:len(common)] != common for path in chosen):
        common = common[:-1]
    return _widened(found, common)


def _widened(found: list[tuple[tuple[str, ...], bool, str]], inner: tuple[str, ...]) -> tuple[str, ...]:
    """The article or main element around a path, or the highest one that adds little but text."""
    named = [depth for depth, name in enumerate(inner, 1) if name in ("article", "main")]
    best = inner[:named[-1]] if named else inner
    for depth in range(len(best) - 1, named[0] - 1 if named else 0, -1):
        added = [(path, text) for path, furniture, text in found
                 if not furniture and path[:depth] == best[:depth] and path[:len(best)] != best]
        other = sum(len(text) for path, text in added if not _is_text(path, text))
        if 4 * other > sum(len(text) for _, text in added):
            break
        best = best[:depth]
    return best


def _smooth(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]


def main_text(page: str | None) -> str:
    """The article of a page, one paragraph per block; empty if there is none."""
    found = blocks(page or "")
    if all(furniture for _, furniture, _ in found):
        return ""
    container = content_container(found)
    kept = [(path, text) for path, furniture, text in found if not furniture and path[:len(container)] == container]
    if not {"article", "main"}.intersection(container):  # nothing tells where the text ends but the text
        first = next((i for i, block in enumerate(kept) if _is_text(*block)), 0)
        last = next((i for i in range(len(kept), 0, -1) if _is_text(*kept[i - 1]) and not IMPRINT.match(kept[i - 1][1])),
                    len(kept))
        kept = kept[first:last]
    return "\n\n".join(text for _, text in kept)


def extract(pages: DataFrame) -> DataFrame:
    """`pages` with the columns `text` and `n_chars` from their `html`.

    Blocks are separated by an empty line; white space within one becomes a single space. A null
    or empty page has empty text. Other columns stay; earlier `text` and `n_chars` are replaced.
    """
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return append(pages, run, "text string, n_chars bigint")


def page_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract(Inputs(spark, folder).table("pages")).select("page_id", "url", "text", "n_chars")
