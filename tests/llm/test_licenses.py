"""License labels against a plain search of the words."""

import re

from tests.llm.corpus import DOC, odd_rows
from tracelink.llm.licenses import PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Invented texts around real license names.
TEXTS = [
    "Released under the MIT License. mit  license",
    "mit-license, MIT\nLICENSE; the license of mit",
    "GNU General Public License, General public licenses, general public license",
    "Apache License Apache License",
    "Permission is hereby granted, free of charge, to any one person obtaining a copy of this software and associated documentation",
    "This is licensed under CC BY-NC 4.0.",
    "permission is granted to any person",
    "émit license mit licensé",
]


def test_base_places_and_labels(spark):
    rows = odd_rows() + [(500 + i, t) for i, t in enumerate(TEXTS)]
    want = []
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        places = [
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [p for p, _ in places]
        labels = ",".join(sorted({v for _, v in places}))
        want.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), labels))
    got = scan_licenses(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    labels = {r.doc_id: (r.labels, r.score) for r in got}
    assert labels[504][0] == "mit" and 0.75 <= labels[504][1] < 1
    assert labels[505] == ("cc-by-nc", 1.0)
    assert labels[506] == ("", 0.0)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], DOC)).count() == 0
