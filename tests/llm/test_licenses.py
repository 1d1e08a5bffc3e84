import re

from dailyflash.llm.licenses import scan_licenses, signature_rules

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in at}))


TEXTS = [
    "", None, "   ", "Plain prose without any notice.",
    "Licensed under CC BY-NC 4.0.\nMore text.", "Released under the MIT License.", "x. All rights\nreserved? all RIGHTS reserved!",
    "cc by cc by cc-by, éCC BY ccby acc by cc bye", "GNU General Public License version 3, see the general public license",
    "SPDX-License-Identifier: Apache-2.0", "Permission is hereby granted, free of charge, to any person obtaining a copy of it",
    "General Public General Public License " * 40, "word " * 30000 + "All Rights Reserved",
]
LABELS = {
    4: "cc-by,cc-by-nc", 5: "mit", 6: "reserved", 8: "gpl,gpl-3.0", 9: "apache-2.0", 10: "mit", 3: "",
}


def test_base_phrases_and_labels(spark):
    assert len(signature_rules()) > 200
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], 2)], "doc_id long, text string, words int")
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(TEXTS[r.doc_id])
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        if r.doc_id in LABELS:
            assert r.labels == LABELS[r.doc_id]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_a_detection_within_a_surer_one_is_dropped(spark):
    docs = spark.createDataFrame([(1, "This is licensed under the GPL version 3 license. The MIT license is another.")], "doc_id long, text string")
    row = scan_licenses(docs).first()
    assert [(d.label, d.first, d.last) for d in sorted(row.detections, key=lambda d: d.first)] == [("gpl-3.0", 2, 8), ("mit", 10, 11)]


def test_long_texts_are_scanned_in_overlapping_segments(spark):
    # A statement before, across and after the border of a segment.
    notice = "licensed under the terms of the gnu lesser general public license version 3"
    docs = [(n, " ".join(["word"] * n + [notice] + ["word"] * 700 + ["mit license"])) for n in (0, 480, 488, 495, 499, 500, 501, 999)]
    for row in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        found = {(d.label, d.first - row.doc_id, d.last - row.doc_id) for d in row.detections}
        assert found == {("lgpl-3.0", 7, 12), ("mit", 713, 714)}, row.doc_id


def test_work_grows_with_the_text_not_with_pairs_of_statements(spark):
    many = 100_000
    text = "cc by " * many + "MIT license. " * 2000
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_base, row.last_word) == (2 * many + 4000, many, 2 * many - 2)
    assert len([d for d in row.detections if d.label == "mit"]) == 2000
