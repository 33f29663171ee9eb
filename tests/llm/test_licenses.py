"""License notices against plain Python over every block of every text."""

import math
import random
import re

import pytest

from blotter.llm import licenses
from blotter.llm.license_texts import NOTICES, PHRASES


def _words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text):
    words = _words(text)
    places, base, blocks = [], set(), set()
    for phrase, label in PHRASES.items():
        own = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(own)] == own]
        places += at
        base |= {label} if at else set()
    steps = {n: max(16, 1 << math.ceil(math.log2(len(t.split())))) for n, (_, t) in enumerate(NOTICES)}
    for step in set(steps.values()):
        for start in range(0, len(words), step):
            held = set(words[start:start + 2 * step])
            found = {n: set(t.split()) for n, (_, t) in enumerate(NOTICES) if steps[n] == step
                     and len(held & set(t.split())) >= math.ceil(0.9 * len(set(t.split())))}
            blocks |= {(start, NOTICES[n][0], len(held & own) / len(own)) for n, own in found.items()
                       if not any(own < other for other in found.values())}
    labels = base | {label for _, label, _ in blocks}
    score = 1.0 if places else max((s for *_, s in blocks), default=0.0)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, sorted(blocks))


@pytest.fixture(scope="module")
def texts(odd_texts):
    """Made up for the test: notices whole, reworded, cut, repeated and amid other words."""
    rng = random.Random(2)
    out = [*odd_texts, "Under the MIT License under the mit license", "apache license, version 2.0 (CC-BY-NC)", "under the\nMIT\tLicense"]
    for _ in range(150):
        own = rng.choice(NOTICES)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            own[rng.randrange(len(own))] = rng.choice(["né", "word", "the"])
        around = [rng.choice(["of", "the", "license", "ÀB", "x1", "gnu", "by"]) for _ in range(rng.randrange(80))]
        cut = rng.randrange(len(around) + 1)
        out.append(rng.choice([" ", ", ", "\n"]).join([*around[:cut], *own, *around[cut:]]))
    return out


def test_notices(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    found = licenses.scan_licenses(docs.repartition(3)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (*row[1:-1], [tuple(b) for b in row.blocks]) == _expected(texts[row.doc_id]), texts[row.doc_id]
    assert sum(r.labels != r.base_labels for r in found) > 50


def test_repeated_rows_and_missing_ids(spark, no_docs):
    docs = spark.createDataFrame([(None, "Released under the MIT License."), (1, None), (1, None)], "doc_id long, text string")
    found = licenses.scan_licenses(docs).collect()
    assert sorted((r.doc_id or 0, r.labels, r.n_words) for r in found) == [(0, "mit", 5), (1, "", 0), (1, "", 0)]
    assert licenses.scan_licenses(no_docs).count() == 0
