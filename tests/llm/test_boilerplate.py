import random
import re
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urlsplit

from geoloom.llm.boilerplate import (
    BLOCK_ELEMENTS,
    drop_boilerplate,
    url_host,
    extract_visible_text,
)
from geoloom.llm.jobs import pages_without_boilerplate
from tests.llm.corpora import (
    colliding_columns_preserved,
    column,
    make_dataframe,
    make_dataframe_with_collisions,
)

COLUMNS = "page_id host text"


def reference_remove_boilerplate(pages, max_ratio, min_pages):
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in pages
        for line in {s.strip() for s in (text or "").split("\n")}
    )

    def is_boilerplate(host, line):
        count = pages_per_line[host, line]
        ratio = pages_per_line[host, line] / pages_per_host[host]
        return (
            host
            and line
            and ratio > max_ratio
            and (count >= min_pages or count >= 2 and ratio > 0.3)
        )

    for page_id, host, text in pages:
        lines = text.split("\n") if text else []
        content_lines = [
            line for line in lines if not is_boilerplate(host, line.strip())
        ]
        yield page_id, host, "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


def assert_boilerplate_removed(spark, pages, max_ratio, min_pages=2):
    rows = drop_boilerplate(
        make_dataframe_with_collisions(spark, pages, COLUMNS), max_ratio, min_pages
    ).collect()
    actual = Counter(
        (row.page_id, row.host, row.text, row.n_lines, row.n_dropped) for row in rows
    )
    assert actual == Counter(
        reference_remove_boilerplate(pages, max_ratio, min_pages)
    ) and colliding_columns_preserved(rows)
    return {row.page_id: row.text for row in rows}


def test_removes_boilerplate_from_large_and_small_hosts(spark, tmp_path):
    pages_per_host = {"large": 300, "middling": 20, "small": 3}
    boilerplate_counts = {
        "large": {"banner": 39, "footer": 7},
        "middling": {"banner": 5},
        "small": {"menu": 2},
    }
    below_threshold_counts = {
        "large": {"yes": 6},
        "middling": {"yes": 4},
        "small": {"banner": 1},
    }
    pages, expected = [], {}
    for host, num_pages in pages_per_host.items():
        for k in range(num_pages):
            content_lines = [
                f"own {k}",
                *(
                    line
                    for line, count in below_threshold_counts[host].items()
                    if k < count
                ),
            ]
            boilerplate_lines = [
                line for line, count in boilerplate_counts[host].items() if k < count
            ]
            expected[len(pages)] = ("\n".join(content_lines), len(boilerplate_lines))
            pages.append(
                (
                    len(pages),
                    f"https://{host}.example.org/{k}",
                    "<br>".join(boilerplate_lines + content_lines),
                )
            )
    make_dataframe(spark, pages, "page_id url html").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    rows = pages_without_boilerplate(spark, str(tmp_path)).collect()
    assert {row.page_id: (row.text, row.n_dropped) for row in rows} == expected


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {k}" for k in range(40_000))
    pages = [
        *[
            (1, "a", "menu\nhalf\n\nown\nown\nown"),
            (2, "a", " menu\r\nhalf\n\n"),
            (3, "a", "\nmenu"),
            (4, "a", None),
        ],
        *[(5, "alone", "menu"), (6, None, "menu"), (7, None, "menu"), (None, "b", "")],
        *[
            (8, "twice", "row"),
            (8, "twice", "row"),
            (9, "long", long_text),
            (10, "long", f"{long_text}\nend"),
        ],
    ]
    texts = assert_boilerplate_removed(spark, pages, 0.5)
    assert [texts[k] for k in (2, 4, 5, 6, 8, 10)] == [
        "half\n\n",
        "",
        "menu",
        "menu",
        "",
        "end",
    ]
    assert assert_boilerplate_removed(spark, [], 0.5) == {}


class ReferenceTextExtractor(HTMLParser):
    """Extract a page's visible text lines using the standard library's HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.text = ""
        self.feed(html or "")
        self.close()
        self.lines = [
            stripped
            for line in self.text.split("\n")
            if (stripped := line.strip(" \t\r"))
        ]

    def handle_endtag(self, tag, attributes=()):
        self.text += "\n" * bool(re.fullmatch("|".join(BLOCK_ELEMENTS), tag))

    handle_starttag = handle_endtag

    def handle_data(self, data):
        self.text += (
            "" if self.cdata_elem in ("script", "style") else data.replace("\xa0", " ")
        )


def test_job_matches_reference_on_sample_pages(spark, source):
    urls = column(source, "pages", "url")
    htmls = column(source, "pages", "html")
    pages = [
        (
            page_id,
            urlsplit(urls[page_id]).hostname,
            "\n".join(ReferenceTextExtractor(htmls[page_id]).lines),
        )
        for page_id in urls
    ]
    assert sorted(pages_without_boilerplate(spark, source).collect()) == sorted(
        reference_remove_boilerplate(pages, 0.02, 5)
    )


def test_extracts_visible_text(spark):
    cases = {
        '<title>T</title><script>t="</p>"</script><!-- x --><P class="a">One <b>bold</b><br/>two': "T\nOne bold\ntwo",
        "<li> a &amp;lt; b &lt;p&gt; </li>\n\n<param>1 < 2<style>p{}": "a &lt; b <p>\n1 < 2",
        "<" * 100_000 + "<!--" * 100_000: "<" * 100_000,
        "caf&eacute; it&#8217;s&mdash;&#x1F600; R&D &none; &": "café it’s—😀 R&D &none; &",
        "&#xD800;&#0;&#999999999;": "\N{REPLACEMENT CHARACTER}" * 3,
        """<a title="a>b">x</a><p class='>' id=it's>y""": "x\ny",
        "": "",
        None: None,
    }
    assert (
        dict(
            make_dataframe(spark, enumerate(cases))
            .select("text", extract_visible_text("text"))
            .collect()
        )
        == cases
    )


def test_extracts_host_from_url(spark):
    cases = {
        "https://user@WWW.Example.com:8080/a b?c=d@e": "www.example.com",
        "//example.org#top": "example.org",
        "http://[::1]:80/": "[::1]",
        "/relative//path": None,
        None: None,
    }
    assert (
        dict(
            make_dataframe(spark, enumerate(cases))
            .select("text", url_host("text"))
            .collect()
        )
        == cases
    )
