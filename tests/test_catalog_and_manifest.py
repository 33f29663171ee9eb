"""Catalog link extraction against Python's HTML parser, and the manifest
jobs against plain string rules."""

from html.parser import HTMLParser

import pandas as pd

from blotter import jobs


class Results(HTMLParser):
    """Brute-force reader: tracks the open result div by nesting depth."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.depth, self.result, self.in_link, self.text = [], 0, None, False, ""

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "div":
            self.depth += 1
            classes = (a.get("class") or "").split()
            if "browse2-result" in classes and "data-view-id" in a:
                self.result = {"view_id": a["data-view-id"], "depth": self.depth, "link": None}
        if tag == "a" and self.result is not None and self.result["link"] is None:
            if "browse2-result-name-link" in (a.get("class") or "").split():
                self.in_link, self.text, self.href = True, "", a.get("href")

    def handle_endtag(self, tag):
        if tag == "a" and self.in_link:
            self.in_link = False
            self.result["link"] = (self.text.strip(), self.href)
        if tag == "div":
            if self.result is not None and self.depth == self.result["depth"]:
                if self.result["link"]:
                    self.rows.append((self.result["view_id"], *self.result["link"]))
                self.result = None
            self.depth -= 1

    def handle_data(self, data):
        if self.in_link:
            self.text += data


def test_extract_links_matches_html_parser(spark, sf001):
    pages = pd.read_parquet(f"{sf001}/catalog_pages.parquet")
    got = {}
    for r in jobs.extract_catalog_links(spark, sf001).collect():
        got.setdefault(r["page_id"], []).append((r["position"], r["view_id"], r["title"], r["href"]))
    for page in pages.itertuples():
        p = Results()
        p.feed(page.html)
        exp = [(i + 1, *row) for i, row in enumerate(p.rows)]
        assert sorted(got.get(page.page_id, [])) == exp, page.page_id


def test_dataset_slugs_and_manifest_round_trip(spark, sf001):
    man = pd.read_parquet(f"{sf001}/portal_manifest.parquet")
    got = sorted(tuple(r) for r in jobs.dataset_slugs(spark, sf001).collect())
    exp = []
    for r in man.itertuples():
        fname = r.dataset.replace(" ", "_").replace(":", "")
        key = r.city.lower().replace(" ", "_")
        exp.append((r.dataset, fname, key, r.city.title(), f"raw/{key}/{fname}.csv",
                    f"converted/{key}/{fname}"))
    assert got == sorted(exp)
    pairs = sorted(tuple("" if v is None else v for v in r) for r in jobs.manifest_io(spark, sf001).collect())
    exp_pairs = sorted((r.city, r.dataset, r.dataset.replace(" ", "_").replace(":", ""),
                        r.download_url or "") for r in man.itertuples())
    assert pairs == exp_pairs
