"""Test boilerplate removal against brute-force counts and text extraction against HTMLParser."""

import re
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urlsplit

from mobility_mart.llm import jobs
from mobility_mart.llm.boilerplate import drop_boilerplate
from mobility_mart.llm.html_text import extract_host, extract_visible_text
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import edge_case_rows, with_clashing_columns


class VisibleTextParser(HTMLParser):
    """Reference parser that extracts visible text from the simple pages in the sample data."""

    def __init__(self, html: str):
        super().__init__()
        self.text, self._hidden = "", False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, _attributes=()):
        self._hidden = tag in ("script", "style", "title")
        self.text += "" if tag in ("a", "b") else "\n"

    def handle_endtag(self, tag):
        self.handle_starttag(tag)
        self._hidden = False

    def handle_data(self, data):
        self.text += "" if self._hidden else data


def brute_force(rows: list[tuple], ratio: float, min_pages: int) -> list[tuple]:
    def split_lines(text):
        return [
            stripped
            for line in (text or "").split("\n")
            if (stripped := line.strip(" \t\r\x0b\x0c"))
        ]

    hosts = [urlsplit(url or "").hostname for _, url, _ in rows]
    pages_per_host = Counter(hosts)
    line_counts = Counter(
        (host, line)
        for host, row in zip(hosts, rows)
        for line in set(split_lines(row[2]))
    )
    boilerplate = {
        (host, line)
        for (host, line), n in line_counts.items()
        if host and n >= min_pages and n / pages_per_host[host] > ratio
    }
    expected = []
    for host, (page_id, url, text) in zip(hosts, rows):
        lines = split_lines(text)
        content_lines = [line for line in lines if (host, line) not in boilerplate]
        cleaned = None if text is None else "\n".join(content_lines)
        expected.append(
            (page_id, url, host, cleaned, len(lines), len(lines) - len(content_lines))
        )
    return expected


def pages(spark, rows):
    """Create a DataFrame of synthetic pages from (page_id, url, text) rows."""
    schema = "page_id long, url string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def test_line_frequency_is_computed_per_host(spark, no_broadcast):
    # "Menu" appears on every page of the small site and exactly half of the large site's pages.
    rows = [
        (i, f"http://small.test/{i}", f" Menu \nstory {i}\nMenu")
        for i in range(100, 103)
    ]
    rows += [
        (i, "https://LARGE.test:8/", "Menu\n" * (i % 2) + "Footer")
        for i in range(200, 400)
    ]
    rows += [(i, "http://tiny.test", "Twice\nTwice") for i in (500, 501)]
    rows += [(600, url, "Menu") for url in (None, "no url", "") for _ in range(3)]
    rows += [(page_id, "http://odd.test", text) for page_id, text in edge_case_rows()]
    cleaned = collect_rows(drop_boilerplate(pages(spark, rows), ratio=0.5))
    assert_same_rows(cleaned, brute_force(rows, 0.5, 3))
    texts = {row[0]: row[3] for row in cleaned}
    assert [texts[i] for i in (100, 201, 500, 600)] == [
        "story 100",
        "Menu",
        "Twice\nTwice",
        "Menu",
    ]


def test_sample_pages_match_brute_force(spark, folders):
    rows = collect_rows(jobs.read_corpus_table(spark, folders["sf0.01"], "pages"))
    expected = brute_force(
        [(i, url, VisibleTextParser(html).text) for i, url, html in rows], 0.1, 3
    )
    cleaned_df = jobs.pages_without_boilerplate(spark, folders["sf0.01"])
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(cleaned_df))
    assert_same_rows(collect_rows(cleaned_df), expected)
    assert any(n_dropped for *_, n_dropped in expected)


def test_empty_input_returns_no_pages(spark):
    assert drop_boilerplate(pages(spark, [])).isEmpty()


def test_extract_visible_text_edge_cases(spark):
    cases = {
        None: None,
        "a<B>b</b><BR/>c": "ab\nc",
        '<script>x="</p>"</SCRIPT >y<!-- <p> -->z<style>never closed': "\ny\nz\n",
        "1 < 2 > 0 & R&D;": "1 < 2 > 0 & R&D;",
        "&amp;lt; &eacute;&#233;&#xE9;&#x1F642;": "&lt; ééé🙂",
        "&#0;&#xD800;&#9999999;&#x;&amp": "&#0;&#xD800;&#9999999;&#x;&amp",
        "<" * 100_000: "<" * 100_000,
    }
    html_df = spark.createDataFrame([(html,) for html in cases], "html string")
    assert (
        dict(collect_rows(html_df.select("html", extract_visible_text("html"))))
        == cases
    )


def test_extract_host_edge_cases(spark):
    cases = {
        "HTTP://user@A.Test.:80/x@y": "a.test",
        "//b.test?next=http://c.test": "b.test",
        "http://[::1]:8/": "[::1]",
        "/relative": None,
        "http:///path": None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(collect_rows(urls_df.select("url", extract_host("url")))) == cases
