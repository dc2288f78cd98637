import collections
import hashlib
import os
import pathlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from tests.llm.builders import documents, odd_rows, words
from tidemark.llm import exact_dedup, line_dedup, line_labels, mixing, near_dedup, quality_rules, repeats, tokenize
from tidemark.llm.components import components


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, odd_rows())


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_exact_copies(spark, docs):
    found = by_id(exact_dedup.copy_groups(docs))
    assert (found[1].keep_id, found[1].group_size, found[1].kept) == (3, 3, False)
    assert found[4].keep_id == found[5].keep_id == 5 and found[None].kept
    assert found[4].text_sha256 == hashlib.sha256(b"").hexdigest()
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 3, 5, None, 6, 7, 8, 9, 10}


def test_exact_copies_equal_a_table_of_texts(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", " ", "a", "A", "a ", "é", "e\u0301", *(" ".join(words(n, 30)) for n in range(40))]
    rows = [(None if rng.random() < 0.2 else int(rng.integers(900)), texts[int(rng.integers(len(texts)) * rng.random())], "en", "a") for _ in range(1500)]
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(-1 if doc_id is None else doc_id)
    expected = []
    for text, ids in groups.items():
        keep, digest = max(ids), hashlib.sha256(text.encode()).hexdigest()
        expected += [(n, keep, len(ids), n == keep, digest) for n in ids]
    # Few partitions merge in one round, more than RUNS_MERGED in two.
    for partitions in (1, 5, exact_dedup.RUNS_MERGED + 6):
        found = exact_dedup.copy_groups(documents(spark, rows).repartition(partitions)).fillna(-1, ["doc_id", "keep_id"])
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_near_copies(docs):
    found = by_id(near_dedup.near_groups(docs))
    assert found[1].group_id == found[2].group_id == found[3].group_id == 1 and found[1].group_size == 4
    assert found[4].group_id == found[5].group_id == found[8].group_id == 4
    assert all(found[n].group_id == n for n in (6, 7, 9, 10, None))
    assert {r.doc_id for r in near_dedup.drop_near_copies(docs).collect()} == {1, 4, None, 6, 7, 9, 10}


def test_one_row_of_each_group_stays(spark):
    base = words(5, 120)
    text, near = " ".join(base), " ".join([*base[:60], "changed", *base[61:]])
    other, unnamed = " ".join(words(6, 80)), " ".join(words(7, 80))
    docs = documents(spark, [(1, text, "en", "a"), (1, text, "de", "a"), (1, near, "en", "a"), (2, other, "en", "a"),
                             *[(None, unnamed, "en", "b")] * 5, (None, unnamed + " more", "en", "b")])
    exact = exact_dedup.drop_copies(docs)
    assert sorted(r.text for r in exact.collect()) == sorted([text, near, other, unnamed, unnamed + " more"])
    for rows in (docs, exact):
        left = near_dedup.drop_near_copies(rows)
        assert left.columns == docs.columns
        assert sorted((r.doc_id or 0, r.text[:9]) for r in left.collect()) == [(0, unnamed[:9]), (1, text[:9]), (2, other[:9])]


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(20)] + [(30, 31), (31, 30), (40, 40), (None, 1)], "a int, b int")
    assert {r.node: r.component for r in components(links).collect()} == {**{n: 0 for n in range(1, 21)}, 31: 30}


def test_repeated_bytes_match_a_search_of_all_strings(docs):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = collections.Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = collections.Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            gone[i:i + 400] |= seen[text[i:i + 400]] > 1
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
        expected[doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert collections.Counter(tuple(r) for r in repeats.remove_repeats(docs).collect()) == expected
    assert sum(row[2] for row in expected) > 1000


def test_repeated_lines(spark):
    line = "one two three four five six seven eight"
    rows = [
        (1, f"{line}\nshort line\n\nshort line"),
        (2, f"{line} nine\nonly here\n{line.replace('four', '4')}\nshort lines"),
        (3, f"{line.replace('four', '4').replace('six', '6')}\n{line.replace('two ', '')}"),
        (None, line),
        (4, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(line_dedup.repeated_lines(docs))
    assert {n: (r.n_lines, r.n_copies, r.n_near_copies, r.dropped) for n, r in found.items()} == {
        1: (3, 1, 0, [3]), 2: (4, 0, 2, [0, 2]), 3: (2, 0, 1, [0]), None: (1, 1, 0, [0]), 4: (0, 0, 0, [])}
    assert by_id(line_dedup.drop_repeated_lines(docs))[2].text == "only here\nshort lines"


def test_short_lines_may_differ_in_one_character(spark):
    notice = "Copyright 2023 Acmé Inc. All rights reserved."
    rows = [(1, f"{notice}\nPage 1\nMenu of the day"), (2, f"{notice.replace('2023', '2024')}\nPage 2\nMenu of the week"),
            (3, f"{notice.replace('é', 'e')}\n{notice.replace('Inc.', 'Inc')}\nMenus of  the day\n{notice.replace('Acmé', 'Other')}")]
    found = by_id(line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {n: r.dropped for n, r in found.items()} == {1: [], 2: [0], 3: [0, 1, 2]}


def test_text_of_lines_unlike_all_others_is_not_moved(spark):
    rng = np.random.default_rng(5)
    line = "one two three four five six seven eight"
    rows = [(n, "\n".join(" ".join(rng.bytes(8).hex() for _ in range(200)) for _ in range(5))) for n in range(100)]
    docs = spark.createDataFrame([*rows, (100, f"{line}\n{line} nine")], "doc_id long, text string").repartition(4).checkpoint()
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    moved = lambda: {f: f.stat().st_size for folder in folders for f in pathlib.Path(folder).rglob("shuffle_*.data")}
    before = moved()
    found = by_id(line_dedup.repeated_lines(docs))
    assert {n: r.dropped for n, r in found.items() if r.dropped} == {100: [1]}
    assert sum(size for f, size in moved().items() if f not in before) < 0.2 * sum(len(text) for _, text in rows)


def test_tokens_equal_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in docs.select("text", tokenize.encoded(F.col("text"), path).alias("ids")).withColumn("back", tokenize.decoded(F.col("ids"), path)).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_encoded_texts_are_handed_on_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(tokenize, "IDS_AT_ONCE", 100)
    vocabulary = tokenize.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(words(n, 30)) for n in range(40)] + [None, ""]
    pieces = list(tokenize.encoded_lists(vocabulary, pa.array(texts)))
    assert len(pieces) > 5 and all(len(piece[:-1].flatten()) < 100 for piece in pieces)
    rows = [row for piece in pieces for row in piece.to_pylist()]
    assert [vocabulary.decode(np.array(row, np.int64)) for row in rows] == [text or "" for text in texts]


def test_quality_counts_and_cutoffs(spark, docs):
    labels = spark.createDataFrame([(1, 1), (6, 0), (77, 1), (None, 1), (2, None)], "doc_id long, quality int")
    found = by_id(quality_rules.quality_verdicts(docs, labels))
    assert (found[9].n_words, found[9].word_chars, found[9].n_repeat_words, found[9].base_failed) == (400, 1600, 400, True)
    assert found[4].base_failed and found[6].kept and found[10].n_symbols == 4
    clean = [(n, " ".join(words(n, 40)), "en", "a") for n in range(1500)]
    junk = [(n, " ".join(w + "***" for w in words(n, 40)), "en", "a") for n in range(1500, 1800)]
    learnt = documents(spark, clean + junk)
    verdicts = quality_rules.quality_verdicts(learnt, learnt.select("doc_id", (F.col("doc_id") < 1500).cast("int").alias("quality")))
    assert {(r.doc_id < 1500, r.kept) for r in verdicts.collect()} == {(True, True), (False, False)}


def test_quality_scores_hold_on_held_out_documents(spark):
    good = [(n, "\n".join(" ".join(words(n * 9 + k, 12)) + "." for k in range(4)), "en", "a") for n in range(300)]
    bad = [(n, "\n".join(" ".join(words(n * 9 + k, 12)).upper() + "!!" for k in range(4)), "en", "a") for n in range(300, 400)]
    docs = documents(spark, good + bad + odd_rows()[4:6])
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    rows = [r for r in line_labels.document_quality(docs, labels).collect() if r.held_out and r.doc_id > 10]
    assert len(rows) > 50 and np.mean([r.predicted == (r.doc_id < 300) for r in rows]) > 0.95


def test_mix_meets_its_targets(spark, docs):
    rows = [(n, " ".join(words(n, 5 + n % 90)), "en", "abc"[n % 7 % 3]) for n in range(4000)]
    frame = documents(spark, rows)
    mixed = mixing.mix(frame).collect()
    for source in {r.source_size for r in mixed}:
        own = [r for r in mixed if r.source_size == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 100
        assert all(r.taken <= 2 * r.size for r in own)
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mixing.mix(frame).collect()))
    assert mixing.mix(docs).count() == docs.count()


def test_few_long_documents_land_near_their_target():
    rng = np.random.default_rng(5)
    for count in (25, 60, 400):
        sizes = np.sort(rng.integers(5, 3_000, count))[::-1]
        taken = mixing.settle(sizes, np.full(count, 0.37), rng.random(count), last=True)
        assert set(taken) <= {0.0, 1.0}
        assert abs(taken @ sizes - 0.37 * sizes.sum()) < 0.002 * sizes.sum() and abs(taken.sum() - 0.37 * count) < 4
    assert list(mixing.settle(np.array([7]), np.array([0.9]), np.array([0.5]), last=True)) == [1.0]


def test_each_row_is_mixed_on_its_own(spark):
    ids = [None] * 1500 + [2**60 + 1] * 300 + [*range(1200)]
    rows = [(doc_id, " ".join(words(n % 2900, 5 + n % 90)), "en", "abc"[n % 3]) for n, doc_id in enumerate(ids)]
    frame = documents(spark, rows + [(None, "all the same", "en", "a")] * 50)
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    taken = collections.Counter(r.kept for r in mixed.where("text != 'all the same'").collect())
    assert max(taken.values()) <= mixing.MAX_COPIES
    size = mixing.word_count(F.col("text"))
    found = {r.source: r.size for r in mixed.groupBy("source").agg(F.sum(size).alias("size")).collect()}
    targets = mixing.source_targets(frame.select("source", size.alias("size"))).collect()
    assert all(abs(found[r.source] - r.target) < 100 for r in targets)
    assert {r.doc_id for r in mixing.mix(frame).collect()} == set(ids)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact_dedup.copy_groups(none), near_dedup.near_groups(none), repeats.remove_repeats(none), line_dedup.repeated_lines(none),
                   mixing.mix(none), quality_rules.quality_verdicts(none, labels), line_labels.document_quality(none, labels)):
        assert result.count() == 0
