"""The corpus operators on small tables: odd rows, empty tables, and results worked out by brute force."""

from __future__ import annotations

import io
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rivulet.llm import compression_quality, language_codes, length_histogram, line_cleaning, near_duplicates, \
    neighbour_graph, packing, source_mixing, token_files, tokenizing, toxicity
from rivulet.llm.training_rows import sample_per_class

DOCS = "doc_id long, text string, lang string, source string, n_chars int, score double, kept string, node long"
LABELS = "doc_id long, quality int, toxic int"
WORDS = ("river stone cloud garden window letter summer winter table bridge music paper forest harbour lamp "
         "village market silver copper morning evening bottle ladder kitchen").split()


def prose(seed: int, count: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if i % 12 == 11 else "") for i in range(count))


def documents() -> list[tuple]:
    """Made-up documents: prose, exact and near copies, and odd rows."""
    texts = {i: prose(i) for i in range(40)}
    texts |= {40: texts[1], 41: texts[1] + " river", 42: None, 43: "", 44: " \n\t ", 45: "one", 46: "one",
              47: "a b c d", 48: "日本語 éé \U0001f600", 49: "long " * 50_000, 50: "12 34!", 51: "x  y \x00 z"}
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 1, None, "yes", i)
            for i, t in texts.items()]
    return rows + [rows[3], (None, texts[2], "en", "s1", 1, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, i % 2, int(i % 3 == 0)) for i in range(40)] + [(41, None, None), (None, 1, 1), (9999, 1, 0)]
    return spark.createDataFrame(rows, LABELS)


OPERATORS = {
    "duplicates": lambda d, l: near_duplicates.near_duplicates(d),
    "lines": lambda d, l: line_cleaning.judge_texts(d),
    "quality": lambda d, l: compression_quality.score_quality(d, compression_quality.fit_quality(d, l)),
    "toxicity": lambda d, l: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, l)),
    "languages": lambda d, l: language_codes.predict_languages(d, language_codes.fit_languages(d)),
    "mixing": lambda d, l: source_mixing.mix_documents(d),
    "lengths": lambda d, l: length_histogram.token_lengths(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(docs, labels, name):
    found = OPERATORS[name](docs, labels)
    assert sorted(str(r.doc_id) for r in found.collect()) == sorted(str(r[0]) for r in documents())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables(docs, labels, name):
    assert OPERATORS[name](docs.limit(0), labels.limit(0)).collect() == []


@pytest.mark.parametrize("start", [near_duplicates._sketch_texts, near_duplicates._shingle_texts])
def test_shingled_words_leave_memory_with_their_task(start):
    text = " ".join(f"word{i}" for i in range(50_000))
    start()(["a b c d e f"])
    tracemalloc.start()
    try:
        start()([text])
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()

    sets = {i: shingles(t) for i, t, *_ in documents() if i is not None}
    component = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("name", [tokenizing.WORD_BPE, tokenizing.BYTE_BPE])
def test_ids_are_those_of_the_tokenizer(name):
    texts = [t for _, t, *_ in documents() if t and len(t) < 9_000] + [
        "a   b \n c", "tab\tb", " lead", "trail ", "x\x1fy z.", "don't I'LL <|endoftext|> <|ENDOFTEXT|>", "\n\nX", "end.,"]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text, ids in zip(texts, tokenizing.encoder(name).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packing_places_every_id_once(docs):
    rows = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    sizes = rows.groupby("sequence_id")["length"].sum()
    assert ((sizes & (sizes - 1)) == 0).all() and sizes.max() <= 2048
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    ids = tokenizing.encoder(tokenizing.WORD_BPE).encode([r[1] for r in documents()])
    assert rows["length"].sum() == sum(len(x) // 4 + 1 for x in ids)
    texts = {r[0]: x + b"\1\0\0\0" for r, x in zip(documents(), ids) if r[0] is not None}
    for r in rows[rows["doc_id"].notna()].itertuples():
        assert zlib.crc32(texts[r.doc_id][4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32


def test_token_files_round_trip(spark, docs, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path)
    want = {r[0]: x for r, x in zip(documents(), tokenizing.encoder(tokenizing.BYTE_BPE).encode(
        [r[1] for r in documents()])) if r[0] is not None}
    seen = []
    for name in sorted(n for n in os.listdir(path) if n.startswith("part")):
        data = (tmp_path / "ids" / name).read_bytes()
        if data:
            file = io.BytesIO(data)
            table = token_files.read_seek_table(file)
            seen += [int(e["doc_id"]) for e in table if e["has_id"]]
            for entry in table[table["has_id"] == 1]:
                assert token_files.read_ids(file, entry).tobytes() == want[int(entry["doc_id"])] + b"\0\0\0\0"
    assert seen == sorted(r[0] for r in documents() if r[0] is not None)
    assert token_files.read_token_files(spark, path).count() == len(documents())


def test_damaged_ids_are_noticed():
    entry = np.array([(1, 1, 0, 9, 1, 0)], dtype=token_files._ENTRY)[0]
    frame = token_files.zstandard.ZstdCompressor().compress(b"\1\0\0\0")
    entry["size"] = len(frame)
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_ids(io.BytesIO(frame), entry)


def test_length_histogram_answers_every_limit(spark):
    lengths = [1, 1, 5, 9000, 9000, 4095, 4096]
    histogram = length_histogram.length_histogram(spark.createDataFrame([(x,) for x in lengths], "n_tokens long")).cache()
    for r in histogram.collect():
        assert r.tokens_within == sum(min(x, r.n_tokens) for x in lengths)
        assert r.docs_beyond == sum(x > r.n_tokens for x in lengths)
    assert {r.context: r.tokens for r in length_histogram.totals_at(histogram, [3, 5000]).collect()} == {
        x: sum(min(n, x) for n in lengths) for x in (3, 5000)}
    assert length_histogram.length_at_share(histogram, 0.5) == 4095


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(9)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (None, rows[1][1])]
    found = neighbour_graph.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0)
    got = {(r.query_id, r.rank): r.vec_id for r in found.collect()}
    ids = [i for i, v in rows if i is not None and neighbour_graph.usable(v)]
    units = np.array([v for i, v in rows if i in ids and i is not None])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    want = {}
    for q in (i for i in ids if i % 50 == 0):
        near = units @ units[ids.index(q)]
        best = sorted((-round(float(s), 9), i) for s, i in zip(near, ids) if i != q)[:5]
        want |= {(q, n + 1): i for n, (_, i) in enumerate(best)}
    assert got.keys() == want.keys()
    assert sum(got[k] == want[k] for k in want) >= 0.9 * len(want)
    assert [got[0, n] for n in range(1, 6)] == [300, 301, 302, 303, 304]


def test_nearest_vectors_are_found_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "SHARD", 100)
    monkeypatch.setattr(neighbour_graph, "ASKED", 4)
    units = np.random.default_rng(2).normal(size=(450, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): r.vec_id for r in neighbour_graph.nearest_vectors(vectors, F.col("id") % 50 == 0).collect()}
    best = np.argsort(-(units[::50] @ units.T), axis=1)[:, 1:6]
    assert found == {(50 * q, n + 1): i for q, row in enumerate(best) for n, i in enumerate(row)}


def test_walks_go_on_until_nothing_near_is_left(spark):
    angles = np.linspace(0, 1, 30)
    codes = [np.round(127 * np.array([np.cos(a), np.sin(a)])).astype(np.int8).tobytes() for a in angles]
    nodes = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(codes)], "node long, code binary")
    chain = spark.createDataFrame([(i, i + 1, 1.0) for i in range(29)], "node long, other long, near float")
    found = neighbour_graph.search_graph(chain, nodes, spark.createDataFrame([(0,)], "query long"))
    assert sorted(r.node for r in found.collect()) == list(range(1, 30))


def test_swaps_are_counted_not_listed(spark):
    # Made up for the test: one text with very many sentences that mention groups.
    found = toxicity.swapped_words("The men met black cats. " * 100_000 + "Women sang.")
    assert found["men", "women"] == 100_000 and found["women", ""] == 1 and len(found) < 20
    assert not toxicity.swapped_words(None) and not toxicity.swapped_words("Nobody is mentioned.")


def test_identity_terms_do_not_make_a_text_toxic(spark, monkeypatch):
    # Made up for the test: all toxic texts mention one group, and an insult.
    rows = [(i, prose(i, 12) + (" muslims are scum." if i % 2 else " a quiet day.")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    test = spark.createDataFrame([(1, "muslims live in this village."), (2, "they live in this village."),
                                  (3, "they live in this village, scum.")], "doc_id long, text string")

    def gain(doc_id):
        model = toxicity.fit_toxicity(docs, labels)
        scores = {r.doc_id: np.log(r.toxicity / (1 - r.toxicity)) for r in toxicity.score_toxicity(test, model).collect()}
        return scores[doc_id] - scores[2]

    assert abs(gain(1)) < 0.1 < 1 < gain(3)
    monkeypatch.setattr(toxicity, "SWAP_PENALTY", 0.0)
    assert gain(1) > 1


def test_raked_weights_meet_the_targets(spark):
    rows = [(s, l, t, float(10 * i + 5)) for i, (s, l, t) in enumerate(
        (s, l, t) for s in "ab" for l in ("en", "de") for t in ("x", "y"))]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")
    targets = {m: spark.createDataFrame(v, "value string, share double") for m, v in {
        "source": [("a", 0.5), ("b", 0.5)], "lang": [("en", 0.7), ("de", 0.3)], "topic": [("x", 0.4), ("y", 0.6)]}.items()}
    raked = source_mixing.rake(cells, targets).toPandas()
    for margin, value, share in (("source", "a", 0.5), ("lang", "en", 0.7), ("topic", "x", 0.4)):
        assert abs(raked[raked[margin] == value].weight.sum() / raked.weight.sum() - share) < 0.01


def test_drawn_tokens_meet_the_targets(spark):
    rows = [(i, prose(i), "en", "rare" if i % 10 == 0 else "common") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": spark.createDataFrame([("rare", 0.5), ("common", 0.5)], "value string, share double")}
    mix = source_mixing.mix_documents(docs, targets=targets).toPandas()
    drawn = (mix.tokens * mix.copies).groupby(mix.source).sum()
    assert abs(drawn["rare"] / drawn.sum() - 0.5) < 0.02
    assert abs(drawn.sum() / mix.tokens.sum() - source_mixing.KEEP_TOKENS) < 0.02
    found = source_mixing.draw_documents(docs, targets=targets)
    assert found.columns == docs.columns
    assert {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()} == {
        i: n for i, n in zip(mix.doc_id, mix.copies) if n}


def test_line_rules():
    assert line_cleaning.line_fails("Home | About | Contact | Help")
    assert line_cleaning.line_fails("This site uses cookies to work better.")
    assert not line_cleaning.line_fails("The boat came back after noon, and nobody asked why.")
    words = ("a b c d e f g h " * 2 + "i").split()
    assert line_cleaning.repeated_words(words) == 16


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label in ((compression_quality.held_out_quality, "quality"), (toxicity.held_out_toxicity, "toxic")):
        rows = job(spark, folder).where("held_out").join(labels, "doc_id")
        assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.97
    rows = language_codes.held_out_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_pipeline_stages_keep_the_columns(spark, docs, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path))
        assert [f.name for f in rows.schema] == [f.name for f in docs.schema], name
        assert rows.where("doc_id is not null").groupBy("doc_id").count().where("count > 2").isEmpty()
    assert corpus_pipeline.pack_sequences(spark, rows, str(tmp_path)).count() >= rows.count()


def test_sample_per_class_takes_the_first_by_hash(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 'rare', 'common') as label").union(
        spark.sql("select null, 'rare' union all select 1, null"))
    got = sample_per_class(rows, "id", "label", 40).orderBy("label", "sample_rank").collect()
    for label in ("common", "rare"):
        first = rows.where(f"label = '{label}' and id is not null").orderBy(F.xxhash64("id"), "id").limit(40)
        assert [r["id"] for r in got if r["label"] == label] == [r["id"] for r in first.collect()]
    assert [r["sample_rank"] for r in got] == [*range(1, 41)] * 2


@pytest.mark.parametrize("name", [tokenizing.WORD_BPE, tokenizing.BYTE_BPE])
def test_ids_of_any_characters_are_those_of_the_tokenizer(name):
    """Letters that change their length in lower case, combining marks, ligatures and unknown letters."""
    draw = random.Random(3)
    odd = "aàİIıßﬁǅ́क़क़가가🙂日Աŉª²ᾳ.,!?'-_ \n\t<|>   "
    texts = ["We flew to İstanbul in May.", "İ", "İstanbul. İİ, a"] + [
        "".join(draw.choice(odd) if draw.random() < 0.8 else chr(draw.randrange(32, 0xD7FF)) for _ in range(draw.randrange(1, 14)))
        for _ in range(5000)]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    want = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    encode = tokenizing.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode
    assert [np.frombuffer(x, "<u4").tolist() for start in range(0, len(texts), 100) for x in encode(texts[start:start + 100])] == want


def test_rare_cells_come_a_limited_number_of_times(spark):
    """One short document of a source that should have half of the mix."""
    docs = spark.createDataFrame([(i, prose(i), "en", "rare" if i == 0 else "common") for i in range(400)],
                                 "doc_id long, text string, lang string, source string")
    targets = {"source": spark.createDataFrame([("rare", 0.5), ("common", 0.5)], "value string, share double")}
    mix = source_mixing.mix_documents(docs, targets=targets).toPandas()
    rare, common = mix[mix.source == "rare"].iloc[0], mix[mix.source == "common"]
    assert rare.copies == source_mixing.MOST_COPIES and rare.wanted_rate > 100
    assert abs((common.tokens * common.rate).sum() + 20 * rare.tokens - source_mixing.KEEP_TOKENS * mix.tokens.sum()) < 1
    assert (common.rate > common.wanted_rate).all()


def test_lengths_at_exact_shares(spark):
    histogram = length_histogram.length_histogram(spark.range(1, 11).toDF("n_tokens"))
    assert [length_histogram.length_at_share(histogram, n / 10) for n in range(1, 11)] == list(range(1, 11))


def test_scores_of_very_small_and_large_vectors(spark):
    rows = [(0, [1e-200, 0.0]), (1, [1e200, 1e200]), (2, [0.0, 1e-300]), (3, [5.0, 0.0])]
    found = neighbour_graph.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 0)
    assert [(r.vec_id, round(r.score, 12)) for r in found.orderBy("rank").collect()] == [(3, 1.0), (1, round(0.5 ** 0.5, 12)), (2, 0.0)]


def test_a_long_text_is_identified_in_parts(spark, docs, monkeypatch):
    model = language_codes.fit_languages(docs)
    whole = [r.lang_score for r in language_codes.predict_languages(docs, model).collect()]
    text = prose(1, 3000)
    start = {}
    monkeypatch.setattr(language_codes, "add_text_columns", lambda d, t, begin, new: start.setdefault("run", begin()))
    language_codes.predict_languages(docs, model)
    before = start["run"]([text])
    monkeypatch.setattr(language_codes, "PART", 1000)
    assert whole and np.allclose(before[1], start["run"]([text])[1])
