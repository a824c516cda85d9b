"""Union-free wrappers of web pages: what the pages of a site have in common.

A page is a stream of tags and texts. Repetitions in it are folded into groups. A wrapper is such a
stream for a whole site; aligning it with a further page or wrapper turns what only one side has
into an optional part, and texts that differ into open slots. What stays the same everywhere is
the site's template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple
from zlib import crc32

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|template|noscript|textarea|svg|iframe|select|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"|<[a-z/!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)

#: Elements that end a line of text; br only leaves a blank.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold parts of a page, and those of them that never hold its article.
CONTAINERS = frozenset("article aside body center details dialog div fieldset footer form header main menu nav section table td".split())
ASIDE = frozenset("aside dialog fieldset footer form header menu nav".split())
#: Words in a class, id or role that mark a part as something beside the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav\w*|newsletter|"
    r"notices?|pager|pagination|popup|promo\w*|related|replies|respond|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Parts marked with ! that never wrap an article, as a step of a path.
NEVER_AROUND = re.compile(r"!(?:nav|menu|footer|header|dialog)\b|!\w+\.(?:comments?|disqus|replies|respond)(?:[_-](?:area|list|section|thread))?$", re.I)
LONGEST_GROUP = 12
#: Containers nested deeper than browsers nest them count as part of the last one.
DEEPEST = 512
#: Where two streams differ, so many parts of each are tried as the place to go on.
LOOK_AHEAD = 64


class Part(NamedTuple):
    """token: a tag, # for a text, or a repeated group. path: the containers around it, those marked as
    aside with a !. text: a checksum of the text, None if it varies. size: its characters."""

    token: str
    path: str
    text: int | None
    size: int


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Tag name (/name for an end tag, empty for a text), text and path of each token."""
    open_parts: list[tuple[str, str]] = [("", "")]
    for match in TOKEN.finditer(html):
        if (text := match["text"]) is not None:
            yield "", text, open_parts[-1][1]
        elif (name := match["name"]) is not None:
            name = name.lower()
            if name in CONTAINERS and match["close"]:
                yield "/" + name, "", open_parts[-1][1]
                at = next((i for i in range(len(open_parts) - 1, 0, -1) if open_parts[i][0] == name), None)
                if at:
                    del open_parts[at:]
            elif name in CONTAINERS and len(open_parts) <= DEEPEST:
                path = open_parts[-1][1]
                named = " ".join(NAMED.findall(match["rest"]))
                own = name in ASIDE and not (name == "header" and ("/article" in path or "/main" in path))
                aside = own or (name != "body" and bool(ASIDE_NAMES.search(named)))
                label = re.sub(r"[\d\s/].*", "", named)
                open_parts.append((name, f"{path}/{'!' * aside}{name}{'.' + label if label else ''}"))
                yield name, "", open_parts[-1][1]
            else:
                yield match["close"] + name, "", open_parts[-1][1]


def fold(parts: list[Part], groups: frozenset[str] = frozenset()) -> list[Part]:
    """Fold sequences that follow each other, or whose group is known already, into groups."""
    out: list[Part] = []
    for part in parts:
        out.append(part)
        if not part.token.startswith(("</", "(", "<br")):
            continue
        for length in range(1, min(LONGEST_GROUP, len(out)) + 1):
            last = out[-length:]
            if last[0].path != part.path or (length == 1 and part.token[0] == "("):
                continue
            name = "(" + "".join(x.token for x in last) + ")+"
            before = out[-length - 1] if len(out) > length else None
            if before and before.token == name:
                taken = length + 1
            elif [x.token for x in out[-2 * length : -length]] == [x.token for x in last]:
                taken = 2 * length
            elif name in groups:
                taken = length
            else:
                continue
            out[-taken:] = [Part(name, part.path, None, sum(x.size for x in out[-taken:]))]
            break
    return out


def page_parts(html: str) -> list[Part]:
    """A page as a folded stream."""
    found = []
    for name, text, path in tokens(html):
        if name:
            found.append(Part(f"<{name}>", path, None, 0))
        elif words := text.split():
            found.append(Part("#", path, crc32(" ".join(words).encode()), len(text)))
    return fold(found)


class Wrapper(NamedTuple):
    """parts of a site's pages in order; optional[i]: some pages lack part i; pages: how many it covers."""

    parts: list[Part]
    optional: list[bool]
    pages: int


def stepwise(left: list[tuple[str, str]], right: list[tuple[str, str]]) -> Iterator[tuple[int, int, int]]:
    """Runs that two streams share, in order, as (start in left, start in right, length).

    Where the streams differ, both go on at the equal pair of parts that skips fewest, among the next
    LOOK_AHEAD parts of either side and what follows in the other. Time grows with the streams' length.
    """
    places: tuple[dict, dict] = ({}, {})
    for found, stream in zip(places, (left, right), strict=True):
        for i, part in enumerate(stream):
            found.setdefault(part, []).append(i)
    a = b = 0
    while a < len(left) and b < len(right):
        start = a
        while a < len(left) and b < len(right) and left[a] == right[b]:
            a, b = a + 1, b + 1
        if a > start:
            yield start, b - a + start, a - start
        best = (len(left) + len(right), 0, 0)
        for skipped in range(LOOK_AHEAD):
            if skipped >= best[0]:
                break
            for side, (stream, at, other_at) in enumerate(((left, a, b), (right, b, a))):
                if at + skipped < len(stream):
                    others = places[1 - side].get(stream[at + skipped], [])
                    if (k := bisect_left(others, other_at)) < len(others):
                        skips = (skipped, others[k] - other_at)
                        best = min(best, (sum(skips), *(skips if side == 0 else skips[::-1])))
        if best[0] == len(left) + len(right):
            best = (0, LOOK_AHEAD, LOOK_AHEAD)
        a, b = a + best[1], b + best[2]


def shared_runs(left: list[tuple[str, str]], right: list[tuple[str, str]]) -> Iterator[tuple[int, int, int]]:
    """Runs that two streams share, in order; the last one, maybe empty, reaches to the end of both."""
    pairs = zip(reversed(left), reversed(right), strict=False)
    tail = next((i for i, (x, y) in enumerate(pairs) if x != y), min(len(left), len(right)))
    ends = len(left) - tail, len(right) - tail
    yield from stepwise(left[: ends[0]], right[: ends[1]])
    yield *ends, tail


def align(one: Wrapper, other: Wrapper) -> Wrapper:
    """The wrapper that covers the pages of both."""
    known = [frozenset(part.token for part in wrapper.parts if part.token[0] == "(") for wrapper in (one, other)]
    sides = []
    for wrapper, groups in ((one, known[1]), (other, known[0])):
        parts = fold(wrapper.parts, groups) if groups - {part.token for part in wrapper.parts} else wrapper.parts
        sides.append((parts, wrapper.optional if len(parts) == len(wrapper.parts) else [False] * len(parts)))
    (left, left_optional), (right, right_optional) = sides
    parts, optional = [], []
    a = b = 0
    for i, j, size in shared_runs([part[:2] for part in left], [part[:2] for part in right]):
        parts += left[a:i] + right[b:j]
        optional += [True] * (i - a + j - b)
        a, b = i + size, j + size
        for x, y, free in zip(left[i:a], right[j:b], map(max, left_optional[i:a], right_optional[j:b]), strict=True):
            parts.append(x._replace(text=x.text if x.text == y.text else None, size=x.size + y.size))
            optional.append(free)
    return Wrapper(parts, optional, one.pages + other.pages)


def within(path: str, outer: str) -> bool:
    return not outer or path == outer or path.startswith(outer + "/")


def beside(path: str, around: str) -> bool:
    """Whether a path leads through a part marked as aside, other than around and those it lies in."""
    at = path.find("/!")
    while at >= 0:
        end = path.find("/", at + 1)
        if not within(around, path[: end if end > 0 else len(path)]):
            return True
        at = path.find("/!", at + 1)
    return False


def sizes_of(parts: list[Part]) -> Counter[str]:
    """The characters in each container."""
    sizes: Counter[str] = Counter()
    for part in parts:
        steps = part.path.split("/")
        for i in range(len(steps)):
            sizes["/".join(steps[: i + 1])] += part.size
    return sizes


def wrapped_in(parts: list[Part], any_kind: bool = False) -> str:
    """The innermost part that is marked as aside but holds most of the text, so that it wraps the article."""
    sizes, around = sizes_of(parts), ""
    for path in sorted((path for path, size in sizes.items() if 2 * size > sizes[""]), key=len):
        step = path.rpartition("/")[2]
        if step.startswith("!"):
            if NEVER_AROUND.match(step) and not any_kind:
                break
            around = path
    return around


def widened(path: str, around: str, parts: list[Part]) -> str:
    """The outermost container around a path that adds no text marked as aside to it, or to the article it is in."""
    steps = path.split("/")
    article = next((i for i, step in enumerate(steps) if re.match(r"article\b", step)), len(steps) - 1)
    path = "/".join(steps[: article + 1])
    asides = [part.path for part in parts if part.size and not within(part.path, path) and beside(part.path, around)]
    outer = ("/".join(steps[: i + 1]) for i in range(article + 1))
    return next(place for place in outer if not any(within(aside, place) for aside in asides))


def article_of(wrapper: Wrapper) -> tuple[str, str, list[int]]:
    """Where a site's pages hold their article, the part marked as aside that wraps it, if any, and the
    checksums of the template's texts.

    The article's body is in the innermost container with three quarters of the varying text. The
    article is the element article around it, if there is one, and whatever lies further out up to
    the first text marked as aside. If nothing varies, as with a single page, all text counts and
    there is no template.
    """
    varying = [part for part in wrapper.parts if part.text is None and part.size]
    template = [part.text for part, free in zip(wrapper.parts, wrapper.optional, strict=True) if part.text is not None and not free]
    around = wrapped_in(varying)
    if wrapper.pages < 3 or all(beside(part.path, around) for part in varying):
        if wrapper.pages >= 3 and all(beside(part.path, around) for part in wrapper.parts if part.size):
            around = wrapped_in(varying, any_kind=True)
        else:
            varying, template = [part for part in wrapper.parts if part.size], []
            around = wrapped_in(varying)
    sizes = sizes_of([part for part in varying if not beside(part.path, around)])
    inner = [path for path, size in sizes.items() if 4 * size >= 3 * sizes[""]]
    return widened(max(inner, key=lambda path: (path.count("/"), path), default=""), around, wrapper.parts), around, sorted(set(template))


def extract(html: str, article: str, around: str, template: frozenset[int]) -> str:
    """The text of a page's article: its blocks but for those of template texts alone, joined by empty lines.

    A preformatted block stays though it be the same on every page.
    """
    listing = False
    blocks: list[str] = []
    block: list[str] = []
    inside = article if any(within(path, article) for _, _, path in tokens(html)) else ""

    def close() -> None:
        own = listing or not template or any(text.strip() and crc32(" ".join(text.split()).encode()) not in template for text in block)
        blocks.append("".join(block) if own else "")
        block.clear()

    for name, text, path in tokens(html):
        if name.removeprefix("/") in BLOCKS:
            close()
            listing = name == "pre"
        elif name == "br":
            block.append(" ")
        elif text and within(path, inside) and not beside(path, around):
            block.append(text)
    close()
    lines = (" ".join(unescape(line).split()) for line in blocks)
    return "\n\n".join(line for line in lines if line)
