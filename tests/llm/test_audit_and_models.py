import itertools
import re

import numpy as np

from pyspark.sql import functions as F
from tests.llm.builders import documents, odd_rows, words
from tidemark.llm import filter_audit, toxicity, whitening


def failed_filters(rows):
    """The filters that each row fails, found text by text."""
    texts = [row[1] or "" for row in rows]
    for (doc_id, *_), text in zip(rows, texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = [r[0] for r, t in zip(rows, texts) if t == text and r[0] is not None and (doc_id is None or r[0] < doc_id)]
        yield {name for name, failed in zip("ABCDE", (
            len(found) < 200, 100 * len(set(found)) < 50 * len(found), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text), smaller)) if failed}


def test_filter_audit_matches_running_every_order(spark):
    many = " ".join(words(4, 300))
    rows = odd_rows() + [(20, many, "en", ""), (21, many, "en", "a"), (None, many, "en", None), (22, many.upper(), "en", "a"),
                         (23, many + " 5%", "en", "b"), (24, "A# " * 300, "en", "b")]
    labels = [(20, 1, 0), (21, 1, 1), (21, 0, None), (24, None, 1), (3, 1, 0), (None, 1, 1), (99, 1, 1)]
    good, toxic = {20, 21, 3}, {21, 24}
    fails = list(failed_filters(rows))
    expected = {}
    for part in {row[3] or "" for row in rows}:
        own = [(row[0], f) for row, f in zip(rows, fails) if (row[3] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i in gone), sum(i in toxic for i in gone)]
        for key in expected:
            if key[0] == part:
                expected[key].append(shapley[key[1][key[2] - 1]])
    found = filter_audit.audit(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_packed_fields_do_not_run_over():
    total = filter_audit.wide_mask(31) * (2**62) + filter_audit.wide_mask(0) * 5
    removed, count = filter_audit.unpack(total)
    assert count == 2**62 + 5 and (removed[:, 0] == 2**62).all() and not removed[:, 1:].any()


def test_toxicity_holds_on_held_out_documents(spark):
    # Invented insults: three words, one of them with endings that vary.
    def text(n, toxic):
        body = words(n, 60)
        return " ".join([*body[:30], *(["Zorgle!", f"blathfex{body[0]}"][n % 2:] if toxic else []), *body[30:]])
    rows = [(n, text(n, n % 5 == 0), "en", "a") for n in range(1500)]
    docs = documents(spark, rows + [(None, None, "en", "a"), (5000, " \n", None, None)])
    labels = docs.where("doc_id < 1500").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    found = toxicity.document_toxicity(docs, labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 1500]
    assert len(held) > 400 and np.mean([r.predicted == (r.doc_id % 5 == 0) for r in held]) > 0.97
    assert {r.predicted for r in found if r.doc_id in (None, 5000)} == {0} and len(found) == len(rows) + 2


def test_leading_components_match_a_full_decomposition():
    rng = np.random.default_rng(3)
    square = rng.normal(size=(40, 30))
    repeated = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    for matrix in (square.T @ square, repeated @ np.diag([5, 5, 5, 2, 2, 1, 0, 0]) @ repeated.T, np.diag([3.0, 1, 2]), np.array([[4.0]]), np.zeros((3, 3))):
        values, axes = whitening.leading_components(matrix, 16)
        expected = np.linalg.eigvalsh(matrix)[::-1][:16]
        assert np.allclose(values, expected[expected > 1e-9], rtol=1e-12)
        assert np.allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-12)
        assert np.allclose(matrix @ axes.T, axes.T * values, atol=1e-11)


def test_components_of_nearly_equal_variance_are_told_apart():
    # The more vectors without a preferred direction, the nearer the variances lie to each other.
    for seed in range(20):
        noise = np.random.default_rng(seed).normal(size=(64, 64))
        matrix = 68 * np.eye(64) + (noise + noise.T) * 68 / 1_000
        values, axes = whitening.leading_components(matrix, 16)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-13)
        assert np.abs(axes @ matrix @ axes.T - np.diag(values)).max() < 1e-11


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(60, 5)) * [3, 1, 0.5, 2, 0.2]).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 4, [float("inf")] + [0.0] * 4, [1.0, 2.0]]
    rows = [(n, v, n) for n, v in enumerate(vectors + vectors[:9] * 20 + odd)] + [(None, vectors[0], 0), (3, vectors[3], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int")
    found = whitening.whiten(frame).toPandas()
    used = [(i, v) for i, v, _ in rows if v and len(v) == 5 and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(np.float32([v for _, v in used]).astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = distinct - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    along = np.abs((x - total / n) @ (axes / np.sqrt(values)))[:, ::-1]
    expected = sorted((-1 if i is None else i, k + 1, int(((n * row - total) ** 2).sum()), round(a[k], 6))
                      for (i, _), row, a in zip(used, x, along) for k in range(5))
    result = sorted(zip(found.vec_id.fillna(-1).astype(int), found.component, found.deviation, found.whitened.abs().round(6)))
    assert [r[:3] for r in result] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in result], [r[3] for r in expected], atol=1e-5)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), values[::-1] / values.sum())


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    alone = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    for result in (filter_audit.audit(none, labels), toxicity.document_toxicity(none, labels), whitening.whiten(vectors),
                   whitening.whiten(vectors.limit(0)), whitening.whiten(alone)):
        assert result.count() == 0
