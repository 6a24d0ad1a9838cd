"""Licence phrases against a plain search, and notices against a comparison with every line and line break."""

from __future__ import annotations

import random
import re

from lakeloom.llm.license_scan import NOTICES, PHRASES, scan_licenses
from tests.llm.texts import doc_table, odd_rows, prose


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(rows):
    found = []
    for doc_id, text in rows:
        words = words_of(text)
        places = [(k, label) for label, p in PHRASES.items() for k in range(len(words)) if tuple(words[k : k + len(p)]) == p]
        labels, notices, share = {label for _, label in places}, set(), 1.0 if places else 0.0
        lines = [words_of(line) for line in (text or "").split("\n")]
        reach = max(len(t.split()) for _, t in NOTICES)
        blocks = lines + [sum(lines[:k], [])[-reach:] + sum(lines[k:], [])[:reach] for k in range(1, len(lines))]
        for held in map(set, blocks):
            reached = [(held & s, len(held & s) / len(s), label) for label, s in ((label, set(t.split())) for label, t in NOTICES) if len(held & s) >= 0.9 * len(s)]
            for common, part, label in reached:
                if not any(common < other for other, *_ in reached):
                    notices.add(label)
                    share = max(share, part)
        for label, notice in NOTICES:
            if f" {notice} " in f" {' '.join(words)} ":
                notices.add(label)
                share = 1.0
        at = [k for k, _ in places]
        found.append((doc_id, len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted(labels)), ",".join(sorted(labels | notices)), round(share, 9)))
    return sorted(found, key=str)


def got(df):
    return sorted(((*tuple(r)[:7], round(r["score"], 9)) for r in df.collect()), key=str)


def test_equals_a_plain_search(spark):
    rng = random.Random(8)
    rows = []
    for doc_id in range(300):
        lines = [prose(rng, rng.randrange(12)) for _ in range(4)]
        for _ in range(rng.randrange(3)):
            notice = rng.choice(NOTICES)[1].split()
            if rng.random() < 0.4:
                notice[rng.randrange(len(notice))] = "other"
            lines.insert(rng.randrange(4), rng.choice([" ", "-", ", "]).join(notice).upper())
        lines.append(rng.choice(["MIT License", "apache_license", "mit  the license", "É mit\nlicense", "General Public\nLicense mit license", "permit license", ""]))
        rows.append((doc_id, "\n".join(lines)))
    assert got(scan_licenses(doc_table(spark, rows))) == expected(rows)


def test_wrapped_notices_and_several_in_a_line(spark):
    texts = {
        1: "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        2: "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files",
        3: "Licensed under CC BY 4.0. Copyright, all rights reserved.",
        4: "Text: licensed under CC BY-SA 4.0. Pictures: licensed under CC BY 4.0.",
        5: "Licensed under CC BY-SA 4.0",
    }
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(doc_table(spark, texts)).collect()}
    assert found == {1: "bsd", 2: "mit", 3: "cc-by,reserved", 4: "cc-by,cc-by-sa", 5: "cc-by-sa"}


def test_odd_rows_and_empty_table(spark):
    assert got(scan_licenses(doc_table(spark, odd_rows()))) == expected(odd_rows())
    assert scan_licenses(doc_table(spark, odd_rows()).where("false")).count() == 0


def test_runs_without_python(spark):
    plan = scan_licenses(doc_table(spark, {1: "mit license"}))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
