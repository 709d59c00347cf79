"""The visible text of HTML pages, laid out as a reader sees it.

Tags are read in order onto a stack of open elements, with the end tags that HTML
lets authors leave out. What lies in a hidden element is skipped; blocks start on
lines of their own, paragraphs are set apart by an empty line, list items carry
their marker and depth, and the cells of a table line up in columns. Formulas are
read in order; of a drawing, its text elements are.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is never shown.
HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "select", "datalist", "audio", "video", "canvas"}
#: Parts of SVG drawings and MathML formulas that aren't shown, and those that hold HTML again.
UNDRAWN = {"annotation", "annotation-xml", "clippath", "defs", "desc", "marker", "mask", "metadata", "mphantom", "pattern", "symbol"}
HTML_AGAIN = {"annotation-xml", "desc", "foreignobject", "mi", "mn", "mo", "ms", "mtext"}
#: Parts of a formula that stand apart from what is before them.
APART = {"mfrac", "mtr", "mtd"}
#: Elements that end a drawing or formula left open.
NOT_DRAWN = {
    "b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1", "h2", "h3", "h4", "h5", "h6",
    "head", "hr", "i", "img", "li", "listing", "menu", "meta", "nobr", "ol", "p", "pre", "ruby", "s", "small", "span", "strong", "strike",
    "sub", "sup", "table", "tt", "u", "ul", "var"}
#: Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
#: Blocks set apart by an empty line, and blocks that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr"}
BLOCK = SPACED | {
    "address", "article", "aside", "body", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer", "form",
    "header", "html", "legend", "li", "main", "menu", "nav", "section", "summary", "caption"}
#: What an opening tag closes if it is still open, and the elements that this doesn't reach beyond.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "thead": ({"caption", "thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"caption", "thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"caption", "thead", "tbody", "tfoot"}, {"table"}), "body": ({"head"}, set()),
}
IN_HEAD = {"head", "title", "meta", "link", "base", "script", "style", "noscript", "template"}

_MARKUP = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*)|<[!?/]")
_COMMENT_END = re.compile(r"--!?>")
_QUOTE_OR_END = re.compile(r"""[>'"]""")
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII)
_MAY_HIDE = re.compile("hidden|style", re.IGNORECASE)
_NUMBER = re.compile(r"\s*([-+]?\d{1,9})", re.ASCII)
_SPACE = re.compile(r"[ \t\n\r\f]+")


def _attributes(tag: str) -> dict[str, str]:
    """Names, in lower case, and values of the attributes in a tag; of a repeated one the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _hides(tag: str) -> bool:
    """Whether an element with these attributes is hidden; its style outranks the ``hidden`` attribute."""
    if not _MAY_HIDE.search(tag):
        return False
    found = _attributes(tag)
    rules = sorted(found.get("style", "").lower().split(";"), key=lambda rule: "!" in rule)  # important ones count last
    style = {name.strip(): value.split("!")[0].strip() for name, _, value in (rule.partition(":") for rule in rules)}
    return (style.get("display") or ("none" if "hidden" in found else "")) == "none" or style.get("visibility") == "hidden"


class _Markup:
    """The tags of a page in order; comments and declarations come as tags without a name.

    A tag ends at the first ``>`` outside of quotes, or at the first one at all if its quotes
    run to the end of the page. What follows a quote is looked up only once, so a page
    full of stray quotes is read in a time that grows with its length.
    """

    def __init__(self, page: str) -> None:
        self.page, self.last, self.ends = page, page.rfind(">"), {}

    def _end(self, at: int) -> int:
        first, passed, end = at, [], -1
        while found := _QUOTE_OR_END.search(self.page, at):
            k = found.start()
            if found[0] == ">" or k in self.ends:
                end = self.ends.get(k, k)
                break
            passed.append(k)
            at = self.page.find(found[0], k + 1) + 1
            if not at:
                break
        self.ends.update(dict.fromkeys(passed, end))
        return end if end >= 0 else self.page.find(">", first)

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """Start and end of the next tag, whether it is an end tag, its name and its attributes."""
        found = _MARKUP.search(self.page, at) if at <= self.last else None
        if not found or found.end() > self.last:
            start = self.page.find("<!--", at)  # a comment left open hides the rest
            return (start, len(self.page), False, "", "") if start >= 0 else None
        start, behind = found.span()
        if found[0] == "<!--":
            short = next((mark for mark in (">", "->") if self.page.startswith(mark, behind)), None)
            closed = None if short else _COMMENT_END.search(self.page, behind)
            return start, behind + len(short) if short else closed.end() if closed else len(self.page), False, "", ""
        if not found[2]:
            return start, self.page.find(">", behind) + 1, False, "", ""
        end = self._end(behind)
        return start, end + 1, bool(found[1]), found[2].lower(), self.page[behind:end]


class _Flow:
    """Text that grows by runs, lines and paragraphs."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.marker = 0, False, "", ""

    def line(self, breaks: int = 1) -> None:
        """Start a new line; the first block of a list item stays beside its marker."""
        self.breaks, self.space = max(self.breaks, 1 if self.marker else breaks), False

    def _open(self) -> None:
        lead = self.indent[:-2] + self.marker if self.marker else self.indent
        self.parts.append("\n" * (self.breaks if self.parts else 0) + lead)
        self.breaks, self.marker, self.space = 0, "", False

    def run(self, text: str) -> None:
        words = _SPACE.sub(" ", text)
        bare = words.strip(" ")
        if not bare:
            self.space = self.space or bool(words)
            return
        if self.breaks or not self.parts:
            self._open()
        lead = " " if (self.space or words[0] == " ") and self.parts[-1].strip() and self.parts[-1][-1:] not in ("\n", " ") else ""
        self.parts.append(lead + bare)
        self.space = words[-1] == " "

    def exact(self, text: str) -> None:
        for k, line in enumerate(text.replace("\r\n", "\n").split("\n")):
            if k:
                self.breaks += 1
            if line:
                self._open()
                self.parts.append(line)

    def text(self) -> str:
        return "".join(self.parts).replace("\xa0", " ")


def _width(text: str) -> int:
    return sum(2 if unicodedata.east_asian_width(c) in "WF" else not unicodedata.combining(c) for c in text) if not text.isascii() else len(text)


def _aligned(rows: list[list[str]]) -> list[str]:
    """Lines of a table with its columns padded to the widest cell; cells may hold lines."""
    split = [[cell.split("\n") for cell in row] for row in rows]
    widths = [max(_width(line) for row in split if k < len(row) for line in row[k]) for k in range(max(map(len, split), default=0))]
    lines = []
    for row in split:
        for n in range(max(map(len, row), default=0)):
            cells = [cell[n] if n < len(cell) else "" for cell in row]
            lines.append("  ".join(c + " " * (w - _width(c)) for c, w in zip(cells, widths, strict=False)).rstrip())
    return lines


def render(page: str | None) -> str:
    """The visible text of a page; empty for null, for an empty page or one that shows nothing."""
    page = page or ""
    flows = [_Flow()]
    tables: list[list[list[str]]] = []
    # Open elements, by how much they hide what they hold (-1 shows text in a drawing), and the kind of drawing that this is.
    stack: list[tuple[str, int, str]] = []
    places: defaultdict[str, list[int]] = defaultdict(list)  # where in the stack the elements of a name are
    lists: list[int | None] = []  # the next number of each open list; None for bullets
    unseen = pre = at = 0

    def close() -> None:
        nonlocal unseen, pre
        name, hides, _ = stack.pop()
        places[name].pop()
        if not unseen and (hides < 0 or name in APART):
            flows[-1].space = True
        unseen -= hides
        if hides or unseen:
            return
        flow = flows[-1]
        if name in ("td", "th") and len(flows) > 1:
            cell = flows.pop().text()
            (tables[-1] or tables[-1].append([]) or tables[-1])[-1].append(cell)
        elif name == "table" and tables:
            lines = _aligned(tables.pop())
            for line in filter(None, lines):
                flow.line()
                flow.exact(line)
            flow.line(2)
        elif name in ("ul", "ol", "menu") and lists:
            lists.pop()
            flow.indent = flow.indent[:-2]
            flow.line(1 if lists else 2)
        elif name in BLOCK:
            pre -= name == "pre"
            flow.marker = "" if name == "li" else flow.marker
            flow.line(2 if name in SPACED else 1)

    def innermost(names: set[str]) -> int:
        return max((places[n][-1] for n in names if places.get(n)), default=-1)

    def close_open(names: set[str], barrier: set[str]) -> None:
        last = innermost(names)
        if last >= 0 and last >= innermost(barrier):
            while len(stack) > last:
                close()

    def show(text: str) -> None:
        if text and not unseen:
            text = html.unescape(text)
            flows[-1].exact(text) if pre else flows[-1].run(text)

    markup = _Markup(page)
    while found := markup.after(at):
        start, end, ends, name, rest = found
        show(page[at:start])
        at = end
        if not name:
            continue
        if ends:
            close_open({name}, {"table"} if name not in ("table", "body", "html") else set())
            continue
        if name in CLOSES:
            close_open(CLOSES[name][0], CLOSES[name][1] | HTML_AGAIN)
        elif name not in IN_HEAD and stack and stack[-1][0] == "head":
            close()
        if name in BLOCK:
            close_open({"p"}, {"td", "th", "table", "li", "div", "button"} | HTML_AGAIN)
        while stack and stack[-1][2] and name in NOT_DRAWN:
            close()
        drawn = stack[-1][2] if stack else ""
        if rest.endswith("/") and (drawn or name in ("svg", "math")):
            continue
        hides = int(name in HIDDEN or _hides(rest) or (drawn != "" and name in UNDRAWN))
        if name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(page, at)
            inner = page[at : end.start() if end else len(page)]
            at = len(inner) + at
            if not hides and name == "textarea":
                show(inner)
            close_end = page.find(">", at)
            at = close_end + 1 if end and close_end >= 0 else len(page)
            continue
        flow = flows[-1]
        if name in VOID:
            if not unseen and not hides:
                if name == "br":
                    flow.breaks, flow.space = flow.breaks + 1, False
                elif name == "hr":
                    flow.line(2)
            continue
        if name == "svg" and drawn != "svg":
            hides += 1  # of a drawing, only text elements and embedded HTML are read
        elif drawn == "svg" and name in ("text", "foreignobject"):
            hides -= 1
        apart = name in APART or (drawn == "svg" and name in ("text", "foreignobject")) or (drawn == "math" and stack[-1][0] == "mfrac")
        inside = "" if drawn and name in HTML_AGAIN else name if name in ("svg", "math") or (drawn == "svg" and name == "text") else drawn
        places[name].append(len(stack))
        stack.append((name, hides, inside))
        unseen += hides
        if unseen:
            continue
        flow.space = flow.space or apart
        if name == "table":
            flow.line(2)
            tables.append([])
        elif name == "tr" and tables:
            tables[-1].append([])
        elif name in ("td", "th"):
            if tables:
                flows.append(_Flow())
            else:
                stack[-1] = ("span", 0, inside)  # a cell outside of a table is plain text
                places["span"].append(places[name].pop())
        elif name in ("ul", "ol", "menu"):
            flow.line(1 if lists else 2)
            start = _NUMBER.match(_attributes(rest).get("start", ""))
            lists.append((int(start[1]) if start else 1) if name == "ol" else None)
            flow.indent += "  "
        elif name == "li":
            flow.line()
            flow.marker = "- " if not lists or lists[-1] is None else f"{lists[-1]}. "
            if lists and lists[-1] is not None:
                lists[-1] += 1
        elif name in BLOCK:
            pre += name == "pre"
            flow.line(2 if name in SPACED else 1)
    show(page[at:])
    while stack:
        close()
    return flows[0].text()


def extract_text(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """``page_id`` and ``text`` of each row; rows that repeat an id are all rendered."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(map(render, batch.column("html").to_pylist()), pa.string())], names=["page_id", "text"])

    return pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(html).cast("string").alias("html")).mapInArrow(run, "page_id long, text string")
