"""A small HTML reader for stored report pages, run inside executor tasks.

It finds what a browser would show for a report page: whether the page has
a report container, the first ``data-report`` attribute, the rows of every
table as header-to-cell maps, and the shot elements (class ``shot-data`` or
``shot``, or a ``data-shot`` attribute) with their text, inner markup and
data attributes. Unclosed markup is tolerated; the worst a broken page can
do is fail its own row.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}
SHOT_CLASSES = {"shot-data", "shot"}
SHOT_ATTRIBUTES = ["data-shot", "data-id", "data-index"]


def _squash(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


class PageReader(HTMLParser):
    """Collects containers, tables and shot elements of one page."""

    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self._line_starts = [0]
        for i, ch in enumerate(source):
            if ch == "\n":
                self._line_starts.append(i + 1)
        self.has_container = False
        self.data_report: str | None = None
        self.tables: list[dict] = []
        self.elements: list[dict] = []
        self._stack: list[dict] = []
        self._tables_open: list[dict] = []

    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        attrs_d = {k: (v if v is not None else "") for k, v in attrs}
        classes = set(attrs_d.get("class", "").split())
        if "report-container" in classes:
            self.has_container = True
        if "data-report" in attrs_d and self.data_report is None:
            self.data_report = attrs_d["data-report"]
        self._table_start(tag)
        if tag in VOID_TAGS:
            return
        node = {"tag": tag, "shot": None}
        if classes & SHOT_CLASSES or "data-shot" in attrs_d:
            inner_start = self._offset() + len(self.get_starttag_text() or "")
            node["shot"] = {"text": [], "start": inner_start, "end": None,
                            **{a: attrs_d.get(a) for a in SHOT_ATTRIBUTES}}
            self.elements.append(node["shot"])
        self._stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self._stack and self._stack[-1]["tag"] == tag:
            self._close_top(self._offset() + len(self.get_starttag_text() or ""))

    def handle_endtag(self, tag):
        self._table_end(tag)
        if tag in VOID_TAGS:
            return
        if not any(n["tag"] == tag for n in self._stack):
            return
        end = self._offset()
        while self._stack:
            top = self._stack[-1]
            self._close_top(end)
            if top["tag"] == tag:
                break

    def _close_top(self, end: int) -> None:
        node = self._stack.pop()
        if node["shot"] is not None and node["shot"]["end"] is None:
            node["shot"]["end"] = end

    def handle_data(self, data):
        for node in self._stack:
            if node["shot"] is not None:
                node["shot"]["text"].append(data)
        if self._tables_open and self._tables_open[-1]["cell"] is not None:
            self._tables_open[-1]["cell"].append(data)

    # Tables: rows outside thead/tfoot count as body rows, as a browser's implied tbody makes them.
    def _table_start(self, tag):
        if tag == "table":
            t = {"index": len(self.tables), "headers": [], "rows": [], "row": None, "cell": None,
                 "cell_kind": None, "section": None}
            self.tables.append(t)
            self._tables_open.append(t)
            return
        if not self._tables_open:
            return
        t = self._tables_open[-1]
        if tag in ("thead", "tbody", "tfoot"):
            self._finish_cell(t)
            self._finish_row(t)
            t["section"] = tag
        elif tag == "tr":
            self._finish_cell(t)
            self._finish_row(t)
            t["row"] = [] if t["section"] not in ("thead", "tfoot") else None
        elif tag in ("td", "th"):
            self._finish_cell(t)
            t["cell"], t["cell_kind"] = [], tag

    def _table_end(self, tag):
        if not self._tables_open:
            return
        t = self._tables_open[-1]
        if tag in ("td", "th"):
            self._finish_cell(t)
        elif tag == "tr":
            self._finish_cell(t)
            self._finish_row(t)
        elif tag in ("thead", "tbody", "tfoot"):
            self._finish_cell(t)
            self._finish_row(t)
            t["section"] = None
        elif tag == "table":
            self._finish_cell(t)
            self._finish_row(t)
            self._tables_open.pop()

    @staticmethod
    def _finish_cell(t):
        if t["cell"] is None:
            return
        text = _squash(t["cell"])
        if t["cell_kind"] == "th":
            t["headers"].append(text)
        elif t["row"] is not None:
            t["row"].append(text)
        t["cell"], t["cell_kind"] = None, None

    @staticmethod
    def _finish_row(t):
        if t["row"]:
            t["rows"].append(t["row"])
        t["row"] = None

    def finish(self) -> dict:
        self.close()
        for t in list(self._tables_open):
            self._finish_cell(t)
            self._finish_row(t)
        tables = []
        for t in self.tables:
            for r, cells in enumerate(t["rows"]):
                tables.append({"table_index": t["index"], "row_index": r, "cells": dict(zip(t["headers"], cells))})
        elements = []
        for pos, e in enumerate(self.elements):
            end = e["end"] if e["end"] is not None else len(self.source)
            elements.append({"pos": pos, "text": _squash(e["text"]), "html": self.source[e["start"]:end],
                             "data_shot": e["data-shot"], "data_id": e["data-id"], "data_index": e["data-index"]})
        return {"has_container": self.has_container, "data_report": self.data_report,
                "tables": tables, "elements": elements}


def read_page(html: str) -> dict:
    """Parse one page; returns the findings, or an ``error`` entry when the page cannot be read."""
    try:
        reader = PageReader(html or "")
        reader.feed(html or "")
        return {**reader.finish(), "error": None}
    except Exception as exc:
        return {"has_container": None, "data_report": None, "tables": [], "elements": [],
                "error": f"{type(exc).__name__}: {exc}"}
