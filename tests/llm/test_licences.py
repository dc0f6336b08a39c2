import textwrap
from pathlib import Path

from ridezones.llm import licences


def test_notices_and_inheritance(spark):
    rows = [
        ("top.txt", "nothing here", None), ("a/LICENSE", licences.NOTICES["MIT"], None),
        ("a/one.txt", "text\nmore text", "MIT"), ("a/b/c/two.txt", "", "MIT"), ("a/b/COPYING", "// " + licences.NOTICES["GPL-3.0"], None),
        ("a/b/three.txt", None, "GPL-3.0"), ("a/b/c/d/four.txt", "x\n# Licensed under the Apache license, version 2.0\ny", "Apache-2.0"),
        ("ab/five.txt", "a license is a version of things we made of the work", None), (None, "no path", None),
        ("a/one.txt", "text\nmore text", "MIT"),
    ]
    files = spark.createDataFrame([(i, p, t, "x") for i, (p, t, _) in enumerate(rows)], "id int, path string, text string, licence string")
    got = {r["id"]: r for r in licences.scan(files.repartition(3), carry=("id",)).collect()}
    assert len(got) == len(rows)
    want = {0: None, 1: "MIT", 2: "MIT", 3: "GPL-3.0", 4: "GPL-3.0", 5: "GPL-3.0", 6: "Apache-2.0", 7: None, 8: None, 9: "MIT"}
    assert {i: r["licence"] for i, r in got.items()} == want
    assert (got[3]["origin"], got[2]["origin"], got[6]["origin"], got[0]["origin"]) == ("a/b", "a", "notice", None)


def test_every_notice_finds_itself(spark):
    files = spark.createDataFrame([(n, f"Intro.\n{t}\nOutro.") for n, t in licences.NOTICES.items()], "path string, text string")
    assert all(r["path"] == r["licence"] and r["score"] > 0.99 for r in licences.scan(files).collect())
    assert licences.scan(files.limit(0)).count() == 0


def test_anchors_lose_no_line(spark):
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(licences.NOTICES.values())], "path string, text string")
    weights, _ = licences.term_weights(files, "text")
    assert 0 < len(licences._anchors(weights, 0.7)) < len(weights)


def test_full_texts_headers_and_wrapped_notices(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    texts = {f.stem: f.read_text() for f in folder.glob("*.txt")}
    rows = [(f"{name}/{part}", text, name) for name, whole in texts.items()
            for part, text in (("LICENSE", "Copyright (c) 2020 Some One\n\n" + whole), ("src/a.py", "x = 1"))]
    rows += [(f"{name}.py", "# Copyright 2020 Some One\n#\n" + textwrap.indent(textwrap.fill(" ".join(text.split()), 70), "# ") + "\nx = 1\n", name)
             for name, text in licences.HEADERS.items()]
    rows += [("wrapped.txt", "Intro.\nLicensed under the Apache\nLicense, Version 2.0.\nOutro.", "Apache-2.0"), ("none.py", "# No permission, no text.\nx = 1", None)]
    files = spark.createDataFrame(rows, "path string, text string, want string")
    assert [r for r in licences.scan(files, carry=("want",)).collect() if r["licence"] != r["want"]] == []


def test_files_with_null_or_shared_paths_keep_their_own_licence(spark):
    mit, apache = licences.NOTICES["MIT"], licences.NOTICES["Apache-2.0"]
    rows = [(1, None, mit), (2, None, "nothing"), (3, "a/x.py", apache), (4, "a/x.py", "nothing"), (5, "a/x.py", mit), (6, None, None)]
    files = spark.createDataFrame(rows, "id int, path string, text string").repartition(2)
    got = {r["id"]: r["licence"] for r in licences.scan(files, carry=("id",)).collect()}
    assert got == {1: "MIT", 2: None, 3: "Apache-2.0", 4: None, 5: "MIT", 6: None}
