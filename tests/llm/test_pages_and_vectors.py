"""Archives and embedding operators against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import io

import numpy as np
import pytest

from kiln.llm import files, near_vectors, vector_search, warc


def test_archives_give_back_every_page(spark):
    rows = [(5, "http://a.example/x y", "<p>é</p>"), (3, None, "<p>é</p>"), (1, "u", None), (2, "u", ""), (9, "u", "z" * 300_000), (None, "u", "lone"), (7, "u", "<p>é</p>")]
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {}
    for i, _, html in rows:
        raw = (html or "").encode()
        first = min((j for j, _, h in rows if (h or "") == (html or "") and j is not None), default=None)
        want[i] = (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "response" if i == first else "revisit", None if i == first else first)
    assert got == want


def test_a_damaged_archive_is_refused():
    packed = warc.page_record(1, "u", b"some payload", None) + warc.page_record(2, "u", b"other", 1)
    assert [warc.page_row(r)["page_id"] for r in warc.read_records(io.BytesIO(packed))] == [1, 2]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(packed[:-9])))


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(6)
    base = r.normal(size=(300, 32))
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(base)]
    rows += [(1000 + i, (base[i % 20] + r.normal(size=32) * 0.12).tolist(), int(i % 20 % 3)) for i in range(150)]
    rows += [(2000 + i, base[7].tolist(), 1) for i in range(60)]
    odd = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(3000 + 50 * i, v, 1) for i, v in enumerate(odd)] + [(4000, base[7].tolist(), None)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def usable(rows):
    good = [(i, v, label) for i, v, label in rows if v and len(v) == 32 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    matrix = np.array([v for _, v, _ in good])
    return good, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_search_finds_the_nearest(vectors):
    rows, table = vectors
    good, unit = usable(rows)
    got = {}
    for r in vector_search.nearest_vectors(table).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    ids = np.array([i for i, _, _ in good])
    assert set(got) == {i for i in ids.tolist() if i % 50 == 0}
    hits = 0
    for i, found in got.items():
        assert sorted(found) == [1, 2, 3, 4, 5]
        cosine = unit @ unit[ids == i][0]
        assert all(s == pytest.approx(cosine[ids == v][0]) for v, s in found.values())
        cosine[ids == i] = -2
        hits += sum(s >= np.sort(cosine)[-5] - 1e-9 for _, s in found.values())
    assert hits >= 0.9 * 5 * len(got)


def test_near_vectors_link_within_labels(vectors):
    rows, table = vectors
    good, unit = usable(rows)
    labels = np.array([-i if label is None else label for i, _, label in good])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None])
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    links = {i: int(n) - 1 for (i, _, _), n in zip(good, near.sum(axis=1))}
    assert all(r.n_links <= links.get(i, 0) for i, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(links.values())
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert {got[2000 + i].component_id for i in range(60)} == {7} and got[4000].n_links == 0


def test_vectors_of_every_length_are_compared(spark):
    r = np.random.default_rng(2)
    rows = [(i, r.normal(size=32).tolist(), 1) for i in range(12)]
    rows += [(100 + i, r.normal(size=8).tolist(), 1) for i in range(4)]
    rows += [(200 + i, rows[12 + i][1], 1) for i in range(3)] + [(300, None, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = {x.vec_id: (x.n_links, x.component_id) for x in near_vectors.near_duplicate_vectors(table).collect()}
    assert len(links) == len(rows) and all(links[200 + i] == links[100 + i] == (1, 100 + i) for i in range(3)) and links[300] == (0, 300)
    best = {x.query_id: x.vec_id for x in vector_search.nearest_vectors(table).collect() if x.rank == 1}
    assert set(best) == {0, 100, 200} and best[0] < 100 and (best[100], best[200]) == (200, 100)


def test_extreme_vectors_and_missing_ids(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(9, 16))
    rows = [(i if i else None, (v * 10.0 ** (170 * (i % 3 - 1))).tolist(), 1) for i, v in enumerate(base)]
    rows += [(50, (base[0] * 1e-170).tolist(), 1), (100, (base[4] * 1e170).tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    best = {x.query_id: (x.vec_id, x.score) for x in vector_search.nearest_vectors(table).collect() if x.rank == 1}
    assert best == {50: (None, pytest.approx(1)), 100: (4, pytest.approx(1))}
    links = {x.vec_id: (x.n_links, x.component_id) for x in near_vectors.near_duplicate_vectors(table).collect()}
    assert links[None] == links[50] == (1, 50) and links[100] == links[4] == (1, 4) and links[7] == (0, 7)


def test_files_lie_where_spark_names_them(tmp_path):
    folder = f"file://{tmp_path}/a folder"
    files.save_file(folder, 3, ".bin", lambda out: out.write(b"abc"))
    (made,) = (tmp_path / "a folder").iterdir()
    assert files.open_for_reading(f"file:{made}").read() == files.open_for_reading(str(made)).read() == b"abc"
    system, path = files.located("s3a://bucket/some folder/x%20y")
    assert type(system).__name__ == "S3FileSystem" and path == "bucket/some folder/x%20y"


@pytest.mark.parametrize("operator", [vector_search.nearest_vectors, near_vectors.near_duplicate_vectors])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
