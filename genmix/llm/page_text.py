"""The main text of web pages, by what the pages of a host have in common.

Each page's containers are scored by their text and links, and the page votes
for the path of its best one. The votes are counted per host, so that pages
whose own text misleads (very short ones, or with much text around it) are read
in the way of the others: every page is read again under its host's winning path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.llm.arrow import text_chunks
from genmix.llm.markup import CONTENT, WORDS, Page, read_page
from genmix.operators.joins import join_aggregate

CONTAINERS = ("article", "body", "center", "div", "main", "section", "table", "td", "form")
LINK_WEIGHT = -3         # of a character in a link, against one outside
CONTENT_WEIGHT = 1.5     # of a container that is named as content
LEAST_SHARE = 0.2        # of a host's votes that a path needs to be used, so five paths at most


def best_container(page: Page) -> int:
    """The path whose elements hold most text with few links; the innermost of equals."""
    left_out = page.left_out()
    weighted, plain = [0] * len(page.names), [0] * len(page.names)
    for _, path, in_link, text in page.pieces:
        if not left_out[path]:
            size = len(text.strip())
            plain[path] += size
            weighted[path] += size * LINK_WEIGHT if in_link else size
    for path in range(len(page.names) - 1, 0, -1):
        plain[page.parents[path]] += plain[path]
        weighted[page.parents[path]] += weighted[path]
    best = (0.0, 0, 0)
    for path, name in enumerate(page.names):
        tag, _, classes = name.rstrip("?!").partition(".")
        if tag in CONTAINERS and plain[path] and not left_out[path]:
            named = tag in ("article", "main") or CONTENT.intersection(w.lower() for w in WORDS.findall(classes))
            score = max(weighted[path], 0) * (CONTENT_WEIGHT if named else 1)
            best = max(best, (score, plain[path], path))
    return best[2]


def text_under(page: Page, container: int) -> str:
    """The blocks of a path's elements in page order, one on each line."""
    inside = page.left_out()
    for path, left_out in enumerate(inside):
        inside[path] = not left_out and (path == container or path > 0 and inside[page.parents[path]])
    blocks: list[list[str]] = []
    last = None
    for block, path, _, text in page.pieces:
        if inside[path]:
            if block != last:
                blocks.append([])
                last = block
            blocks[-1].append(text)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning paths of every host (null: no host), most votes first, one on each line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in text_chunks(batch.column(1)):
                found = [read_page(html or "") for html in batch.column(1).slice(first, end - first).to_pylist()]
                paths = [page.path_text(best_container(page)) for page in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(paths, pa.string())],
                                                 ["host", "path"])

    votes = (pages.where("host IS NOT NULL").select("host", "html").mapInArrow(run, "host string, path string")
             .where("path != ''").groupBy("host", "path").agg(F.count("*").alias("votes")))
    most = votes.groupBy("host").agg((F.sum("votes") * LEAST_SHARE).alias("least"))
    order = F.struct(-F.col("votes"), -F.length("path"), "path")
    return (votes.join(most, "host").where("votes >= least").groupBy("host")
            .agg(F.array_sort(F.collect_list(order)).alias("paths"))
            .select("host", F.array_join("paths.path", "\n").alias("paths")))


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
              html_column: str = "html") -> DataFrame:
    """The article of every page, without what stands around or inside it for other ends.

    Returns one row per page with the id, the url, ``text`` and the ``path`` it was found
    under; other columns are ignored. Left out are menus, heads and ends of pages,
    sidebars, notices, adverts, forms, scripts, styles, hidden elements and reader
    comments, by their elements and by the words in their class names, ids and
    roles. An article's own head, with its title, is part of it. A block's white space becomes
    one blank; blocks stand on lines of their own. A line break and a table cell
    are white space. Texts are empty for pages without one, null html included.
    A page without a host in its url, or without any of its host's winning paths,
    is read under its own best container. Repeated ids are pages of their own.
    """
    host = F.lower(F.try_parse_url(F.col(url_column), F.lit("HOST")))
    rows = pages.select(F.col(id_column), F.col(url_column), host.alias("host"), F.col(html_column).alias("html"))
    rows = rows.toDF("page_id", "url", "host", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in text_chunks(batch.column(3)):
                part = batch.slice(first, end - first)
                texts, used = [], []
                for html, paths in zip(part.column(3).to_pylist(), part.column(4).to_pylist(), strict=True):
                    page = read_page(html or "")
                    known = (page.find_path(path) for path in (paths or "").split("\n") if path)
                    text = ""
                    for container in [*(path for path in known if path is not None), best_container(page)]:
                        text = text_under(page, container)
                        if text:
                            break
                    texts.append(text)
                    used.append(page.path_text(container) if text else None)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string()),
                                                  pa.array(used, pa.string())], ["page_id", "url", "text", "path"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.select("page_id", "url").dtypes)
    return join_aggregate(rows, host_paths(rows), ["host"], "left").mapInArrow(run, f"{kinds}, text string, path string")
