"""Union-free regular expressions over the pages of one web host.

Pages made from one template differ in their texts, in parts that only some of them have and in
parts that repeat. Starting with one page, a wrapper is aligned with page after page, and each
mismatch makes it more general: differing text becomes a slot, a part without a counterpart becomes
optional, and equal parts in a row become one repeated part.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr", "img"}
# Start tags that end an open paragraph, and elements that end one of their own kind before them as
# long as it lies in the same list or table.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
                  "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main",
                  "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
ENDS_OWN_KIND = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
                 "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
                 "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
                 "th": ({"td", "th"}, {"tr", "table"})}

# Elements, and words in names of classes and ids, that never hold an article's own text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
ASIDE_WORD = re.compile(
    r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe)")
# Words that only say what shape an element has, and words after which a name tells something else:
# whether the page has such an element, or which topic it is about.
SHAPES = {"area", "bar", "block", "body", "box", "container", "content", "inner", "item", "items", "links",
          "list", "outer", "panel", "row", "section", "text", "widget", "wrap", "wrapper"}
ABOUT = {"category", "format", "has", "hide", "no", "not", "show", "tag", "topic", "type", "with", "without"}

Token = tuple[str, str]  # ("<", label), (">", name) or ("#", text)


def tokens(page: str) -> list[Token]:
    """Tags and texts of a page in order; comments, declarations and raw elements are left out.

    A tag's label is its name with its classes and ids.
    """
    out, at = [], 0
    while match := _MARKUP.search(page, at):
        if match.start() > at:
            out.append(("#", html.unescape(page[at:match.start()])))
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            out.append((">", name))
        elif name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        else:
            names = " ".join(n.strip("\"'") for n in _NAMES.findall(match[3])) if match[3] else ""
            out.append(("<", f"{name} {names}".strip()))
    if at < len(page):
        out.append(("#", html.unescape(page[at:])))
    return _closed(out)


def _closed(stream: list[Token]) -> list[Token]:
    """The same tokens with the end tags that browsers add, and without those that end nothing."""
    out, open_ones = [], []

    def close(names: set[str], within: set[str]) -> None:
        for depth in range(len(open_ones) - 1, -1, -1):
            if open_ones[depth] in within:
                return
            if open_ones[depth] in names:
                out.extend((">", name) for name in reversed(open_ones[depth:]))
                del open_ones[depth:]
                return

    for kind, value in stream:
        if kind == "#":
            out.append((kind, value))
            continue
        name = value.split(" ", 1)[0]
        if kind == ">":
            # the end of a bold or linked text ends no block inside it
            close({name}, set(open_ones) - INLINE if name in INLINE else set())
            continue
        if name in ENDS_PARAGRAPH:
            close({"p"}, {"button", "td", "th", "table"})
        if name in ENDS_OWN_KIND:
            close(*ENDS_OWN_KIND[name])
        out.append((kind, value))
        if name not in VOID:
            open_ones.append(name)
    return out + [(">", name) for name in reversed(open_ones)]


def _names_aside(name: str) -> bool:
    """Whether a class or id such as `site-footer` or `comment_list` names an aside by its last word."""
    words = [w for w in re.split(r"[-_\d]+", name.lower()) if w]
    while len(words) > 1 and words[-1] in SHAPES:
        words.pop()
    return bool(words) and not ABOUT & set(words) and bool(ASIDE_WORD.fullmatch(words[-1]))


def is_aside(label: str) -> bool:
    """Whether an element with this label is a menu, notice, advert or the like.

    The page itself never is: names on `html` and `body` tell what else the page has.
    """
    name, _, names = label.partition(" ")
    return name in ASIDE or bool(
        names and name not in ("html", "body") and any(map(_names_aside, names.split())))


@dataclass
class Part:
    """An element of a wrapper. `slot` is the mean length of the texts that differ in it."""

    label: str
    parts: list["Part"] = field(default_factory=list)
    text: str | None = ""
    slot: float = 0.0
    optional: bool = False
    repeated: bool = False


def parse(page: list[Token]) -> Part:
    """The block elements of a page as a wrapper of that page alone."""
    root = Part("page")
    stack = [root]
    for kind, value in page:
        name = value.split(" ", 1)[0]
        if kind == "#":
            stack[-1].text += value
        elif name in INLINE or name in VOID:
            continue
        elif kind == "<":
            part = Part(value)
            stack[-1].parts.append(part)
            stack.append(part)
        else:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].label.split(" ", 1)[0] == name:
                    del stack[depth:]
                    break
    todo = [root]
    while todo:  # parts come before their own parts, so fold from the end
        part = todo.pop()
        part.text = " ".join(part.text.split())
        todo.extend(part.parts)
    return _folded(root)


def _folded(part: Part) -> Part:
    """Join parts in a row that have one label into a repeated part."""
    folded: list[Part] = []
    for child in part.parts[:]:
        child = _folded(child)
        if folded and folded[-1].label == child.label:
            folded[-1] = align(folded[-1], child)
            folded[-1].repeated = True
        else:
            folded.append(child)
    part.parts = folded
    return part


def align(wrapper: Part, page: Part) -> Part:
    """The least general wrapper that covers both."""
    same = wrapper.text is not None and wrapper.text == page.text
    length = page.slot if page.text is None else len(page.text)
    known = wrapper.slot if wrapper.text is None else len(wrapper.text)
    out = Part(wrapper.label, text=wrapper.text if same else None,
               slot=0.0 if same else (known + length) / 2,
               optional=wrapper.optional or page.optional,
               repeated=wrapper.repeated or page.repeated)
    ours, theirs = wrapper.parts, page.parts
    # longest common subsequence of labels
    best = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i in range(len(ours) - 1, -1, -1):
        for j in range(len(theirs) - 1, -1, -1):
            best[i][j] = (best[i + 1][j + 1] + 1 if ours[i].label == theirs[j].label
                          else max(best[i + 1][j], best[i][j + 1]))
    i = j = 0
    while i < len(ours) or j < len(theirs):
        if i < len(ours) and j < len(theirs) and ours[i].label == theirs[j].label:
            out.parts.append(align(ours[i], theirs[j]))
            i, j = i + 1, j + 1
        elif j == len(theirs) or i < len(ours) and best[i + 1][j] >= best[i][j + 1]:
            ours[i].optional = True
            out.parts.append(ours[i])
            i += 1
        else:
            theirs[j].optional = True
            out.parts.append(theirs[j])
            j += 1
    return out


def infer(pages: list[str]) -> Part | None:
    """A wrapper of all given pages."""
    wrapper = None
    for page in dict.fromkeys(pages):
        parsed = parse(tokens(page))
        wrapper = parsed if wrapper is None else align(wrapper, parsed)
    return wrapper


def main_part(wrapper: Part) -> str:
    """Label of the part that holds the host's articles.

    An `article` or `main` element is taken at its word. Otherwise it is the innermost part that
    holds at least half of all slot text outside menus, notices and the like.
    """
    def weight(part: Part) -> float:
        own = part.slot if part.text is None else 0.0
        return own + sum(weight(p) for p in part.parts if not is_aside(p.label))

    todo, named = [wrapper], {}
    while todo:
        part = todo.pop()
        named.setdefault(part.label.split(" ", 1)[0], part.label)
        todo.extend(p for p in part.parts
                    if p.label.split(" ", 1)[0] in ("article", "main") or not is_aside(p.label))
    for name in ("article", "main"):
        if name in named:
            return name
    part, total = wrapper, weight(wrapper)
    while total:
        inner = max((p for p in part.parts if not is_aside(p.label)), key=weight, default=None)
        if (inner is None or weight(inner) < total / 2
                or inner.label.split(" ", 1)[0] not in ("html", "body", "div", "section", "td",
                                                        "table", "tbody", "tr", "center")):
            break
        part = inner
    return part.label


def extract(page: str, main: str) -> str:
    """Text of all elements of a page labelled `main`, without their asides.

    `main` may be a name alone. A page without such an element gives its body's text.
    """
    stream = tokens(page)
    inside = _spans(stream, lambda label: label == main or label.split(" ", 1)[0] == main)
    inside = inside or _spans(stream, lambda label: label == "body" or label.startswith("body "))
    text: list[str] = []
    # the elements' own start tags are left out, so that their names are not tested
    for begin, end in [(begin + 1, end) for begin, end in inside] or [(0, len(stream))]:
        k = begin
        skipped = dict(_spans(stream[begin:end], is_aside))
        while k < end:
            if k - begin in skipped:
                k = begin + skipped[k - begin]
                text.append(" ")
                continue
            kind, value = stream[k]
            if kind == "#":
                text.append(value)
            elif value.split(" ", 1)[0] not in INLINE:
                text.append(" ")
            k += 1
        text.append(" ")
    return " ".join("".join(text).split())


def _spans(stream: list[Token], wanted) -> list[tuple[int, int]]:
    """Outermost elements with a wanted label, up to their end tag or the end of the stream."""
    out, k = [], 0
    while k < len(stream):
        kind, label = stream[k]
        if kind == "<" and wanted(label) and (name := label.split(" ", 1)[0]) not in VOID:
            depth, end = 1, k + 1
            while end < len(stream) and depth:
                other, value = stream[end]
                if other != "#" and value.split(" ", 1)[0] == name:
                    depth += 1 if other == "<" else -1
                end += 1
            out.append((k, end))
            k = end
        else:
            k += 1
    return out
