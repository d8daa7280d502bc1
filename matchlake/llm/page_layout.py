"""Parse a web page, score its containers as main-content candidates, and extract their text."""

import re
from collections import Counter
from html import unescape

# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that exist on every page, even when their tags are omitted.
_IMPLIED_TAGS = frozenset("html head body".split())
# Elements that may contain the main content.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
# Elements that begin and end a block of text.
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table tbody tfoot th thead tr "
    "ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)

_MAX_PATH_DEPTH = 8
_PARENT_SCORE_WEIGHT = 0.6
_ARTICLE_BONUS = 2.0
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.9

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _Element:
    """An HTML element with its running text counts, link counts and content score."""

    characters = link_characters = links = 0
    score = 0.0
    holds_main = holds_title = False

    def __init__(self, tag: str, attributes: str, parent: "_Element | None"):
        self.tag, self.parent = tag, parent
        self.is_furniture = tag in _BOILERPLATE_TAGS
        self.is_container = tag in _CONTAINER_TAGS or parent is None
        segment = self._read(attributes) if attributes else tag
        if parent is None:
            self.block = self
            self.path = (segment,)
            self.in_link = False
            self.in_article = False
            return
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.path = (
            (*parent.path[1 - _MAX_PATH_DEPTH :], segment)
            if self.is_container
            else parent.path
        )
        self.in_link = tag == "a" or parent.in_link
        self.in_article = tag == "article" or parent.in_article

    def _read(self, attributes: str) -> str:
        """Flag boilerplate and return the path segment: the tag plus classes with numbers masked."""
        values = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes.lower())
        }
        classes = values.get("class", "")
        # Ignore heading ids: they repeat the heading text and do not indicate its role.
        element_id = "" if re.fullmatch("h[1-6]", self.tag) else values.get("id", "")
        words = re.findall("[a-z]+", f"{classes} {element_id} {values.get('role', '')}")
        is_hidden = "hidden" in values or _INVISIBLE.search(values.get("style", ""))
        if is_hidden or not _BOILERPLATE_WORDS.isdisjoint(words):
            self.is_furniture = True
        return ".".join([self.tag, *sorted(set(re.sub(r"\d+", "#", classes).split()))])

    def close(self) -> None:
        """Finalise the boilerplate flag and, if it is unset, add counts and score to the parent."""
        parent = self.parent
        self.holds_title |= self.tag == "h1"
        self.holds_main |= self.tag == "main" or (
            self.tag == "article" and self.holds_title
        )
        parent.holds_title |= self.holds_title
        parent.holds_main |= self.holds_main
        if self.holds_main:
            self.is_furniture = False
        elif self.links >= _MENU_LINKS and self.tag != "p":
            self.is_furniture |= (
                self.link_characters >= _MENU_LINK_SHARE * self.characters
            )
        if self.is_furniture:
            return
        parent.characters += self.characters
        parent.link_characters += self.link_characters
        parent.links += self.links + (self.tag == "a")
        should_decay = self.is_container and not parent.in_article
        parent.score += self.score * (_PARENT_SCORE_WEIGHT if should_decay else 1)


class PageLayout:
    """An HTML page parsed in a single pass, tolerating missing and unmatched end tags."""

    def __init__(self, html: str):
        self._current = _Element("body", "", None)
        self._elements = [self._current]
        self._open_tags = Counter()
        # Text runs as (element, text) pairs. A text of None marks a block boundary.
        self._runs: list[tuple[_Element, str | None]] = []
        offset = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[offset:])
        while self._current.parent:
            self._close()

    def best_path(self) -> str | None:
        """Return the container path with the highest content score, or None if none is positive."""
        scores = self.scores()
        best = max(scores, key=scores.get)
        return best if scores[best] > 0 else None

    def scores(self) -> dict[str, float]:
        """Return the score of each container path in document order, excluding boilerplate."""
        scores, boilerplate = Counter(), set()
        for element in self._elements:
            if element.is_furniture or element.parent in boilerplate:
                boilerplate.add(element)
            elif element.is_container:
                bonus = _ARTICLE_BONUS if element.tag in ("article", "main") else 1
                scores[">".join(element.path)] += bonus * element.score
        return scores

    def text_at(self, path: str | None) -> str:
        """Return the non-boilerplate text of all containers at ``path``, one block per line."""
        selected, boilerplate = set(), set()
        for element in self._elements:
            if element.is_furniture or element.parent in boilerplate:
                boilerplate.add(element)
            elif element.parent in selected or ">".join(element.path) == path:
                selected.add(element)
        blocks = [[]]
        for element, text in self._runs:
            if text is None:
                blocks.append([])
            elif element in selected:
                blocks[-1].append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)))
        lines = (" ".join("".join(block).split()) for block in blocks if block)
        return "\n".join(filter(None, lines))

    def _add_text(self, text: str) -> None:
        element = self._current
        num_chars = len(text.strip())
        self._runs.append((element, text))
        element.characters += num_chars
        if element.in_link:
            element.link_characters += num_chars
        else:
            element.score += num_chars

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                block_tag := self._current.block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block_tag)
            self._runs.append((self._current, None))
        is_self_closing = (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        )
        if not (tag in _VOID_TAGS or tag in _IMPLIED_TAGS or is_self_closing):
            self._current = _Element(tag, attributes, self._current)
            self._elements.append(self._current)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._close()

    def _close(self) -> None:
        element = self._current
        element.close()
        self._open_tags[element.tag] -= 1
        self._current = element.parent
        if element.block is element:
            self._runs.append((element, None))
