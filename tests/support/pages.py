"""Parse a publication page with the standard library's HTML parser."""

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

LINK_CLASS = "external-link"
RELEASE_LABEL = "Data da última extração:"
EXCLUDING_ATTRIBUTES = ("class", "temprop")


@dataclass
class _Element:
    """An HTML element with its start and end offsets in the page text."""

    tag: str
    start: int
    end: int | None = None


class ParsedPage(HTMLParser):
    """Extract a page's download links and the text of ``div`` elements with none of ``EXCLUDING_ATTRIBUTES``."""

    def __init__(self, html: str):
        super().__init__()
        self.links: list[str] = []
        self._plain_divs: list[_Element] = []
        self._open: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._length = 0
        self.feed(html)
        self.close()

    def release_dates(self) -> list[str]:
        """Return the text after ``RELEASE_LABEL``, up to any next colon, for each plain div that starts with it."""
        text = "".join(self._texts)
        release_divs = (
            div
            for div in self._plain_divs
            if text.startswith(RELEASE_LABEL, div.start, div.end)
        )
        return [
            text[div.start + len(RELEASE_LABEL) : div.end].partition(":")[0].strip()
            for div in release_divs
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        element = _Element(tag, self._length)
        self._open.append(element)
        self._open_tags[tag] += 1
        if (
            tag == "a"
            and "href" in attributes
            and LINK_CLASS in attributes.get("class", "").split()
        ):
            self.links.append(attributes["href"])
        elif tag == "div" and attributes.keys().isdisjoint(EXCLUDING_ATTRIBUTES):
            self._plain_divs.append(element)

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        initial_open_count = self._open_tags[tag]
        while initial_open_count and self._open_tags[tag] == initial_open_count:
            element = self._open.pop()
            element.end = self._length
            self._open_tags[element.tag] -= 1

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].tag in ("script", "style")):
            self._texts.append(data)
            self._length += len(data)
