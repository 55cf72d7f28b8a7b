"""Pages and archives of unusual form: very deep, very many blocks, parts of a file without a record. All are made up for the test."""

import pytest

from cargolens.llm.html_extraction import extract, match_trees, parse, shape
from cargolens.llm.scratch import Scratch
from cargolens.llm.warc import read_archive, write_archive


def plain_matching(tree, other):
    """Size of the largest alignment, straight from the definition."""
    def children(nodes, at):
        out, child = [], at + 1
        while child < at + nodes[at][1]:
            out.append(child)
            child += nodes[child][1]
        return out

    def size(i, j):
        if tree[i][0] != other[j][0]:
            return 0
        a, b = children(tree, i), children(other, j)
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for p, x in enumerate(a):
            for q, y in enumerate(b):
                best[p + 1][q + 1] = max(best[p][q + 1], best[p + 1][q], best[p][q] + size(x, y))
        return 1 + best[-1][-1]

    return size(0, 0)


def test_alignment_is_a_largest_one():
    pages = ["<ul><li>a<li><p>b</ul><p>c<h2>d</h2>", "<p>c<ul><li><p>b<li>a</ul><h2>d</h2><p>e", "<div><p>a</div><div><h2>b</h2><p>c</div>", "<div><h2>a</h2></div><p>x<div><p>b</div>", ""]
    trees = [shape(parse(page))[0] for page in pages]
    for one in trees:
        for other in trees:
            size, pairs = match_trees(one, other)
            assert size == len(pairs) == plain_matching(one, other)
            assert all(one[i][0] == other[j][0] for i, j in pairs)


def test_deep_and_long_pages(spark):
    deep = "<div>" * 5000 + "<p>inside"
    wide = "".join(f"<h2>h{i}</h2><p>text {i}</p>" for i in range(5000))
    rows = [(1, "http://h/", deep), (2, "http://h/", deep + "<p>more"), (3, "http://h/", wide), (4, "http://h/", wide + "<ul><li>end</ul>")]
    found = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "inside" and found[2] == "inside\nmore"
    assert found[3].split("\n") == [t for i in range(5000) for t in (f"h{i}", f"text {i}")] and found[4] == found[3] + "\nend"


@pytest.mark.parametrize("part_bytes", ["20000", "134217728"])
def test_archive_parts_without_a_record(spark, part_bytes):
    """A payload of many false record starts fills whole parts of the file."""
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nHTTP/1\r\n\r\nabcde\r\n\r\n"
    pages = [(i, "u", f"page {i} " * 50) for i in range(100)] + [(100, "u", fake * 2000), (101, "u", "last"), (102, "u", "last")]
    scratch, setting = Scratch(spark, "test"), "spark.sql.files.maxPartitionBytes"
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), scratch.path("a"))
    before = spark.conf.get(setting)
    spark.conf.set(setting, part_bytes)
    try:
        found = {r.page_id: (r.payload_bytes, r.refers_to, r.payload_digest) for r in read_archive(spark, scratch.path("a")).collect()}
    finally:
        spark.conf.set(setting, before)
    assert {i: f[:2] for i, f in found.items()} == {i: (len(html), 101 if i == 102 else None) for i, _, html in pages}
    assert found[101][2] == found[102][2] and len({f[2] for f in found.values()}) == 102
