"""Reference extraction and crawling using the standard library's HTML parser and XPath support."""

import re
from datetime import timedelta
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

from advertmart.sources.boards import FIELD_SELECTORS
from tests.support.tables import read_rows

_BLOCKS = set(
    "p div ul ol li dl dt dd h1 h2 h3 h4 h5 h6 section article header footer".split()
)
_BLOCKS |= {"table", "tr", "hr"}
_CLASS_TEST = re.compile(r"contains\(@class, '([\w-]+)'\)")


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("document")
        self.stack = [self.root]
        self.feed(re.sub("\r\n?", "\n", html or ""))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self.handle_endtag("p")
        list_tags = [
            e.tag for e in self.stack if e.tag in ("ul", "ol", "dl", "li", "dt", "dd")
        ]
        if (
            tag in ("li", "dt", "dd")
            and list_tags
            and list_tags[-1] in ("li", "dt", "dd")
        ):
            self.handle_endtag(list_tags[-1])
        element = SubElement(
            self.stack[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "hr", "img", "input", "meta"):
            self.stack.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.stack):
            while self.stack.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.stack[-1], "#text").text = data

    def select(self, xpath, context_node=None):
        for class_name in _CLASS_TEST.findall(xpath):
            for element in self.root.iter():
                if class_name in element.get("class", ""):
                    element.set(f"has-{class_name}", "")
        xpath = "." + _CLASS_TEST.sub(r"@has-\1", xpath).lstrip(".")
        matches = (self.root if context_node is None else context_node).findall(xpath)
        return [element for element in self.root.iter() if element in matches]

    def text(self, xpath, visible=False):
        def render_text(element):
            if element.tag in ("script", "style"):
                return ""
            inner = (element.text or "").replace("\n", " ") + "".join(
                map(render_text, element)
            )
            return f"\n{inner}\n" if element.tag in _BLOCKS | {"br"} else inner

        for element in self.select(xpath):
            if visible:
                normalized = (
                    " ".join(line.split()) for line in render_text(element).split("\n")
                )
                return "\n".join(filter(None, normalized))
            return "".join(element.itertext()).strip()
        return "N/A"

    def href(self, xpath, context_node=None):
        return next(
            (element.get("href") for element in self.select(xpath, context_node)), None
        )


class Site:
    """Reference crawler over the pages stored in a directory of input tables."""

    def __init__(self, data_dir):
        self.boards = {
            row["website_name"]: row for row in read_rows(data_dir, "job_boards")
        }
        self.searches, self.listings, self.adverts = (
            [
                row
                for row in read_rows(data_dir, name)
                if row["website_name"] in self.boards
            ]
            for name in ("board_searches", "listing_pages", "advert_pages")
        )
        for page in self.listings:
            board, document = self.boards[page["website_name"]], Document(page["html"])
            cards = document.select(board["card_xpath"])
            hrefs = [document.href(board["link_xpath"], card) for card in cards]
            page["links"] = [
                urljoin(page["url"], h.strip()) for h in hrefs if h is not None
            ]
            next_href = document.href(board["next_xpath"])
            page["next"] = (
                None if next_href is None else urljoin(page["url"], next_href.strip())
            )
        self.current_listings, self.current_adverts = (
            {
                (page["website_name"], page["url"]): page
                for page in sorted(
                    pages, key=lambda page: (page["fetched_at"], page["page_id"])
                )
            }
            for pages in (self.listings, self.adverts)
        )

    def record(self, page, visible=None):
        board = self.boards[page["website_name"]]
        document = Document(page["html"])
        visible = board["visible_text"] if visible is None else visible
        fields = {
            name: document.text(board[key], visible)
            for name, key in FIELD_SELECTORS.items()
        }
        return {
            **page,
            **fields,
            "job_url": page["url"],
            "date_extracted": page["fetched_at"],
        }

    def walk(self, search, limited=True):
        """Follow a search's pagination and return the visited pages and the stop reason."""
        name, url, pages = search["website_name"], search["start_url"], []
        limit = self.boards[name]["number_of_pages"] if limited else None
        while True:
            stop_conditions = {
                "last_page": url is None,
                "loop": any(page["url"] == url for page in pages),
                "missing_page": (name, url) not in self.current_listings,
                "page_limit": limit is not None and len(pages) >= limit,
            }
            if reasons := [
                reason for reason, applies in stop_conditions.items() if applies
            ]:
                return pages, reasons[0] if pages else "no_page"
            pages.append(self.current_listings[name, url])
            url = pages[-1]["next"]

    def postings(self):
        for search in self.searches:
            name = search["website_name"]
            links = [link for page in self.walk(search)[0] for link in page["links"]]
            if self.boards[name]["distinct_links"]:
                links = list(dict.fromkeys(links))
            pages = filter(
                None, (self.current_adverts.get((name, link)) for link in links)
            )
            for visit_number, page in enumerate(pages, 1):
                yield {**search, **self.record(page), "visit_number": visit_number}

    def link_fetches(self):
        fetches = {}
        for page in self.adverts:
            fetches.setdefault((page["website_name"], page["url"]), []).append(page)
        for listing in self.listings:
            for position, link in enumerate(listing["links"], 1):
                for page in fetches.get((listing["website_name"], link), []):
                    delay_micros = (
                        page["fetched_at"] - listing["fetched_at"]
                    ) // timedelta(microseconds=1)
                    if 0 <= delay_micros <= 3_600_000_000:
                        yield listing["page_id"], position, page[
                            "page_id"
                        ], link, delay_micros
