"""The corpus operators on small rows, against plain statements of what they promise."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlab.llm import chat, language, mixing, packing, quality, sharding, token_counts, toxicity
from cohortlab.llm import near_duplicates as near
from cohortlab.llm.components import components
from cohortlab.llm.exact_duplicates import exact_duplicates
from cohortlab.llm.near_duplicates import near_duplicates
from cohortlab.llm.rows import join_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Invented for the tests, with nulls, empty and repeated rows, ties and one long text.
ROWS = [
    (1, prose(1), "en", "a", 300),
    (2, prose(1), "en", "a", 300),
    (2, prose(1), "en", "a", 300),
    (3, prose(1).upper(), "en", None, None),
    (4, prose(2), None, "b", 300),
    (5, prose(2) + " omega", "en", "b", 306),
    (6, None, "de", "b", None),
    (7, "", None, None, 0),
    (8, " \n\t ", "en", "", 4),
    (9, "12 34", "en", "c", 5),
    (10, prose(3, 20_000), "en", "c", 100_000),
    (11, "ein Satz über Äpfel und Öfen", "de", "c", 28),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2)])
def test_curve_visits_every_cell_and_steps_to_a_neighbour(spark, axes, bits):
    cells = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=axes)), [f"c{i}" for i in range(axes)])
    way = cells.withColumn("i", sharding.curve_index([F.col(c) for c in cells.columns], bits)).orderBy("i").collect()
    assert [r["i"] for r in way] == list(range(1 << axes * bits))
    assert all(sum(abs(a - b) for a, b in zip(p[:-1], q[:-1])) == 1 for p, q in zip(way, way[1:]))


def test_shards_are_even_and_gapless_and_replace_clashing_columns(docs, empty):
    rows = sharding.hilbert_shards(docs.withColumn("Shard", F.lit("old")), shards=5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == len(ROWS) and len(slots) == 5
    assert all(sorted(s) == list(range(len(s))) and len(s) in (2, 3) for s in slots.values())
    assert sharding.hilbert_shards(empty).count() == 0


def test_shards_follow_dates(docs):
    dated = docs.withColumn("day", F.date_add(F.lit("2024-01-01").cast("date"), F.col("doc_id").cast("int")))
    rows = sharding.hilbert_shards(dated, columns=("day",), shards=3).orderBy("shard", "slot").collect()
    assert [r["day"] for r in rows] == sorted(r["day"] for r in rows)


def test_targets_share_all_words_by_weight_up_to_three_times_a_source():
    assert mixing.source_targets([100, 100, 100]) == [187.5, 75.0, 37.5]
    assert mixing.source_targets([10, 100, 100]) == [30.0, 120.0, 60.0]
    assert mixing.source_targets([]) == []


def test_quotas_are_split_without_loss():
    split = mixing.split_quotas([50, 7, 0], 6, seed=3)
    assert split.sum(axis=0).tolist() == [50, 7, 0]
    assert split.sum(axis=1).max() - split.sum(axis=1).min() <= 2


def test_mix_takes_no_document_more_than_three_times(docs, empty):
    taken = mixing.mixed(docs, mixing.word_count()).select("row.doc_id", "size", "target", "shards").collect()
    assert len(taken) == len(ROWS) and all(len(r["shards"]) <= 3 for r in taken)
    copies = mixing.mix_documents(docs, mixing.word_count())
    assert copies.count() == sum(len(r["shards"]) for r in taken)
    assert mixing.mix_documents(empty, mixing.word_count()).count() == 0


def test_plan_fills_sequences_without_gaps_or_overlap():
    lengths = {2048: 3, 1500: 4, 700: 9, 548: 5, 100: 31, 1: 7}
    used = {}
    for run in packing.plan_packing(lengths):
        for i in range(run.n):
            at = run.offset + run.length * (i % run.each)
            used.setdefault(run.sequence + i // run.each, []).append((at, at + run.length))
    spans = [sorted(s) for s in used.values()]
    assert all(s[0][0] == 0 and s[-1][1] <= 2048 and all(a[1] == b[0] for a, b in zip(s, s[1:])) for s in spans)
    assert sum(map(len, spans)) == sum(lengths.values())


def test_packed_sequences_hold_the_token_ids_of_every_document(docs, empty):
    from tokenizers import Tokenizer

    vocabulary = packing.read_vocabulary()
    placed = packing.packed(packing.token_pieces(docs, vocabulary))
    sequences = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(placed).collect()}
    found = {}
    for r in placed.orderBy("piece").collect():
        ids = sequences[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])]
        assert zlib.crc32(ids) == r["ids_crc32"]
        found.setdefault(r["id"], []).append(ids)
    tokenizer = Tokenizer.from_str(vocabulary)
    for doc_id, text, *_ in ROWS:
        if doc_id != 2:  # its rows are repeated
            want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
            assert b"".join(found[doc_id]) == np.array(want, dtype="<u4").tobytes()
    assert packing.pack_documents(empty).count() == 0


def test_copies_of_a_document_lie_in_different_sequences(spark):
    words = prose(1, 400).split()  # in any order these make texts of one length
    rows = [(i, " ".join(np.random.default_rng(i).permutation(words))) for i in range(40) for _ in range(3)]
    placed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    whole = placed.groupBy("sequence_id").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("docs")).agg(F.sum("n"), F.sum("docs")).first()
    assert whole[0] >= 120 and whole[1] > 0.85 * whole[0]


def test_prefix_counts_equal_the_library_on_odd_texts():
    from sentencepiece import SentencePieceProcessor

    model = token_counts.read_model()
    library, counts = SentencePieceProcessor(model_proto=model), token_counts.PrefixCounts(model)
    parts = ["a", " ", "  ", "\n", "the", "ing", "é", "日本", "😀", "▁", "<s>", "12", "\x00", "tion"]
    draw = np.random.default_rng(1)
    for _ in range(500):
        text = "".join(draw.choice(parts, draw.integers(0, 12)))
        n, fit = counts.texts([text], 3)[0]
        assert n == len(library.encode(text))
        assert fit == max(i for i in range(len(text) + 1) if len(library.encode(text[:i])) <= 3)


def test_chat_turns_read_back_exactly(spark):
    # Made up for the test: texts that look like the template's own markers.
    texts = [r"\### Assistant: </turn> ok", r"<turn><\text><\\/turn><|endoftext|>", "", "é\n😀"]
    form = chat.template(chat.read_vocabulary())
    for role, text in itertools.product(["assistant", "user", ""], texts):
        ids, loss = form.format(role, text)
        assert form.read(ids) == (role, text)
        assert chat.unescape(form.decode(ids[loss])) == (text if role == "assistant" else "")
        assert form.written(ids).count("</turn>") == 1
    rows = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(rows).first()["n_turns"] == 3


def test_language_of_texts_without_letters_is_unknown(docs, empty):
    found = by_id(language.languages(docs, F.lit(True)))
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {6, 7, 8, 9}
    assert found[11]["lang_pred"] == "de" and found[1]["lang_pred"] == "en"
    assert language.languages(empty, F.lit(True)).count() == 0


def test_language_of_held_out_documents(spark, data_dir):
    found = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    assert found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def brute_force_groups(rows):
    """The smallest id that each document reaches over links of 85 % of three-word shingles."""
    sets = {}
    for doc_id, text in rows:
        words = text.lower().split()
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    found = near_duplicates(spark.createDataFrame(rows), words=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == brute_force_groups(rows)


def test_near_duplicates_in_groups_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "SKETCHES_PER_BLOCK", 16)
    monkeypatch.setattr(near, "CHARACTERS_PER_BLOCK", 8_000)
    # Made up for the test: copies with one word changed, and a row of texts in which each differs a little from the one before.
    words = prose(1, 100).split()
    rows = [(i, " ".join([*words[: i % 100], f"new{i}", *words[i % 100 + 1 :]])) for i in range(200)]
    rows += [(1000 + i, " ".join([*[f"w{j}" for j in range(4 * i)], *words[4 * i :]])) for i in range(20)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == brute_force_groups(rows)


def test_joins_cut_frequent_keys_into_parts(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("k"))
    groups = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    joined = join_groups(rows, groups, "k", "id", 3000)
    assert joined.where("least = k").count() == joined.count() == 3000
    assert joined.columns == ["k", "id", "n", "least"]


def test_near_duplicates_of_odd_rows(docs, empty):
    found = by_id(near_duplicates(docs))
    assert {i: r["component_id"] for i, r in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4} | {i: i for i in range(6, 12)}
    assert near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 70)], "a long, b long")
    assert dict(components(links).collect()) == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_exact_duplicates(docs, empty):
    found = by_id(exact_duplicates(docs))
    assert (found[1]["keep_id"], found[1]["group_size"], found[1]["kept"]) == (2, 3, False)
    assert (found[6]["keep_id"], found[7]["kept"], found[3]["group_size"]) == (7, True, 1)
    assert exact_duplicates(empty).count() == 0


def test_toxicity_learns_words_and_spares_reported_ones(spark):
    # Made up for the test: "blorg" stands for an insult.
    rows = [(i, prose(i, 20) + (". you blorg. such a blorg" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    more = spark.createDataFrame([(900, prose(900) + ". you blorg. a blorg", None), (901, prose(901), None), (902, None, None)], labelled.schema)
    scores = by_id(toxicity.toxicity(labelled.union(more), labelled, F.lit(True)))
    assert (scores[900]["predicted"], scores[901]["predicted"], scores[902]["predicted"]) == (1, 0, 0)
    grammar = toxicity.Grammar({"blorg": 9.0})
    assert grammar.features("you blorg") != grammar.features("he said blorg") != grammar.features("not blorg")
    assert toxicity.toxicity(labelled.limit(0), labelled.limit(0), F.lit(True)).count() == 0


# Made up for the test.
@pytest.mark.parametrize("threat", ["i will kill you", "ich werde dich töten", "je vais te tuer", "te voy a matar"])
def test_threats_count_in_every_word_order(threat):
    clean = toxicity.Grammar({}).features("a b c d. e f g")
    found = dict(zip(toxicity.KINDS, toxicity.Grammar({}).features(f"a b. {threat}. e f g")))
    assert found["t"] > 0 and sum(clean[:-1]) == 0
    verb = next(w for w in threat.split() if w in toxicity.CLOSED_CLASSES["threat"].split())
    assert sum(toxicity.Grammar({}).features(f"you a. b {verb} c. you d")[:-1]) == 0  # the target is in another clause
    learned = dict(zip(toxicity.KINDS, toxicity.Grammar({verb: 9.0}).features(f"a {verb} b")))
    assert learned["I"] > 0 and learned["t"] == 0


# Made up for the test: "blorg" stands for an insult.
@pytest.mark.parametrize("text, kind", [("he said blorg", "q"), ('"blorg", he said', "q"), ("you blorg", "A"), ("blorg that you are", "A"), ("a blorg", "I"), ("he said so. a blorg", "I")])
def test_targets_and_reports_count_on_either_side(text, kind):
    found = dict(zip(toxicity.KINDS, toxicity.Grammar({"blorg": 9.0}).features(text)))
    assert [k for k, n in found.items() if n] == [kind]


def test_a_caller_can_name_the_closed_classes():
    grammar = toxicity.Grammar({"blorg": 9.0}, {"target": "tha thou", "report": "quoth"})
    assert dict(zip(toxicity.KINDS, grammar.features("thou blorg. you blorg. blorg quoth the raven")))["A"] > 0
    assert grammar.closed == {"tha": "y", "thou": "y", "quoth": "r"}


def test_an_id_on_many_rows_is_learned_from_once(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(toxicity, "fit", lambda x, y, shares, fit=toxicity.fit: fitted.append(len(y)) or fit(x, y, shares))
    rows = [(i % 40, prose(i, 20), int(i % 40 < 20)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.toxicity(labelled, labelled, F.lit(True)).count() == 400 and fitted == [40]


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = {r["toxic"]: r["share"] for r in found.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[1] > 0.8 and right[0] > 0.98


def test_quality_measures_and_rule_order(spark, docs, empty):
    text = "a b c x a b c\nline one\n\nline one\n#é"
    row = quality.quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [row[m] for m in quality.MEASURES] == [12, 23, 1, 1, 6]
    rules = [quality.Rule("never", lambda t: False), quality.Rule("always", lambda t: True)]
    varied = " ".join(f"w{i}" for i in range(60))
    assert [r.name for r in quality.rank_rules(spark.createDataFrame([(varied,)] * 50, "text string"), rules)] == ["always", "never"]
    late = quality.Rule("late", lambda t: t.endswith("#"))  # only seen in whole texts that pass the base rules
    long = " ".join(f"w{i}" for i in range(5000)) + " #"
    assert [r.name for r in quality.rank_rules(spark.createDataFrame([(long,), ("x " * 60,)], "text string"), [rules[0], late])] == ["late", "never"]
    found = by_id(quality.quality(docs))
    assert found[1]["kept"] and not found[3]["kept"] and found[6]["base_failed"]
    assert quality.quality(empty).count() == 0


def test_pipeline_filters_judge_rows_not_ids(spark, scratch):
    # Made up for the test: rows without an id, and ids that stand for two texts, one of them rejected.
    rows = [
        (None, prose(1)),
        (None, prose(2)),
        (None, prose(2)),
        (1, prose(3)),
        (1, prose(4)),
        (2, prose(5)),
        (2, "12 34"),
        (3, prose(6)),
        (3, prose(3)),
        (4, prose(7)),
        (4, prose(6) + " omega"),
    ]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in rows], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect())
    assert kept == sorted([(0, prose(1)), (0, prose(2)), (3, prose(3)), (1, prose(4)), (2, prose(5)), (3, prose(6)), (4, prose(7))])


def test_pipeline_runs_on_odd_rows(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    placed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in placed.collect()} <= {2, 3, 4, 5, 10, 11}


def test_pipeline_returns_the_token_ids_of_whole_texts(spark, scratch):
    from tokenizers import Tokenizer

    texts = [prose(i, 3000 if i == 1 else 50) for i in range(1, 9)]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    joined = packing.sequences(corpus_pipeline.run(spark, scratch)).collect()
    found = b"".join(bytes(r["ids"]) for r in joined)
    tokenizer = Tokenizer.from_str(packing.read_vocabulary())
    want = [np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], dtype="<u4").tobytes() for text in texts]
    assert len(found) == sum(map(len, want)) and all(len(r["ids"]) <= 4 * packing.SEQUENCE for r in joined)
    assert all(ids in found for ids in want[1:])
