"""Operators on documents, compared with brute force on small made-up rows."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from importlib import resources

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gemline.llm import language, quality
from gemline.llm import near_duplicates as near_duplicate_module
from gemline.llm.known_licences import TEXTS
from gemline.llm.licence_scan import known_digests, scan_licences
from gemline.llm.near_duplicates import near_duplicates, without_near_duplicates
from gemline.llm.packing import credit, pack
from gemline.llm.pieces import PieceCodec, decode_pieces, encode_pieces, kept_codec
from gemline.llm.stored import use_small_batches
from gemline.llm.tokens import WordTokenizer

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCUMENTS = "doc_id long, text string, source string, n long, digest string"


def _documents(spark, texts):
    """Rows with a column whose name the operators use inside."""
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, i, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def _varied_texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", "two words"]
    for _ in range(40):
        base = pick.choices(words, k=pick.randint(5, 120))
        for _ in range(pick.randint(1, 5)):
            changed = [pick.choice(words) if pick.random() < 0.02 else word for word in base]
            texts.append(" ".join(changed))
    return texts


def _copies_with_more_and_more_changes() -> list[str | None]:
    """A hundred versions of one text, many of them just below the threshold of each other."""
    pick = random.Random(8)
    base = [f"w{pick.randrange(1000)}" for _ in range(150)]
    return [" ".join(f"v{pick.randrange(50)}" if pick.random() < n / 1500 else word for word in base) for n in range(100)]


@pytest.mark.parametrize(
    ("texts", "block_nodes"),
    [(_varied_texts(), 2048), (_copies_with_more_and_more_changes(), 20)],
    ids=["varied", "one group in blocks"],
)
def test_near_duplicates_equal_brute_force(spark, monkeypatch, texts, block_nodes):
    monkeypatch.setattr(near_duplicate_module, "BLOCK_NODES", block_nodes)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    component = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    documents = _documents(spark, texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component, strict=True))}
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == set(component)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(_documents(spark, [])).collect() == []


def test_near_duplicates_are_dropped_by_row(spark):
    a, b, c = "one two three four five six", "seven eight nine ten eleven twelve", "red green blue black white grey"
    rows = [(3, a, 1), (5, a, 2), (5, b, 3), (5, b, 3), (None, c, 4), (None, c, 5), (2**60 + 1, c, 6), (None, None, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = without_near_duplicates(documents).collect()
    assert sorted((r["doc_id"], r["text"], r["row"]) for r in kept if r["text"]) == [(3, a, 1), (5, b, 3), (2**60 + 1, c, 6)]
    assert [r["row"] for r in kept if not r["text"]] == [7]


def test_ids_stay_exact_beside_nulls(spark):
    ids = [2**60 + 1, None, 7]
    documents = spark.createDataFrame([(i, "Some words of a text.", "s") for i in ids], "doc_id long, text string, source string").coalesce(1)
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    model = language.LanguageModel(["these are words of a text", "das sind Wörter in einem Text"], ["en", "de"])
    for found in (near_duplicates(documents), pack(documents, path), language.identify_languages(documents, model)):
        assert {r["doc_id"] for r in found.collect()} == set(ids)


def test_pipeline_of_few_and_of_no_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", TOKENIZERS)
    # Made up for this test: good sentences, two of them copies, beside shouted noise.
    good = [f"The {word} was open all day, and many people from the village came to see it." for word in ("library", "museum", "market", "station")]
    bad = [f"!!! {word} {word} {word} $$$ CLICK ||| NOW !!! {word}" for word in ("WIN", "BUY", "FREE", "CASH")]
    texts = [*good, good[0], *bad, None, ""]
    for name, n in (("few", len(texts)), ("none", 0)):
        docs = [(i, text, "a.example/x", "en") for i, text in enumerate(texts)][:n]
        labels = [(i, int(i < 5)) for i in range(9)][:n]
        spark.createDataFrame(docs, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{tmp_path}/few").collect()} == {0, 1, 2, 3}
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []


def test_packing_places_every_token_once(spark):
    texts = [*_varied_texts(), "long " * 3000]
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(_documents(spark, texts), path, length=512, turn=64).orderBy("doc_id", "start").collect()
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for piece in (p for p in pieces if p["doc_id"] == doc_id):
            assert (piece["start"], piece["doc_tokens"]) == (at, len(ids))
            at += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(ids[piece["start"] : at])
        assert at == len(ids)
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == ends.get(piece["sequence_id"], 0)
        ends[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert sorted(ends) == list(range(len(ends)))
    assert all(n == 512 or (n < 512 and n & (n - 1) == 0) for n in ends.values())
    assert pack(_documents(spark, []), path).collect() == []


def test_packing_equals_a_plain_deficit_round_robin(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pick, length, turn = random.Random(2), 256, 16
    weights = {"a": 5, "b": 2, "c": 1}
    docs = [(i, "word " * pick.randint(0, 90), pick.choice("aabcd")) for i in range(150)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, source string").coalesce(1)
    given = spark.createDataFrame([*weights.items(), ("a", 0)], "source string, weight int")
    pieces = pack(rows, path, given, length=length, turn=turn).collect()
    packed = [(p["doc_id"], k) for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])) for k in range(p["start"], p["start"] + p["length"])]

    weights["d"] = 1
    credits = {r["source"]: r["part"] for r in rows.select("source", credit("source").alias("part")).distinct().collect()}
    earned = {s: length * w / sum(weights.values()) for s, w in weights.items()}
    turns = {s: max(turn, round(e)) for s, e in earned.items()}
    queues = {s: [(d, k) for d, text, source in docs if source == s for k in range(text.count(" ") + 1)] for s in weights}
    deficit = {s: credits[s] * min(turns[s], len(queues[s])) for s in weights}
    sent, expected = dict.fromkeys(weights, 0), []
    while any(sent[s] < len(queues[s]) for s in weights):
        for s in sorted(weights):
            deficit[s] += earned[s]
            while sent[s] < len(queues[s]):
                # A turn ends with its document, or where a multiple of its length is reached.
                end = sent[s] + 1
                while end < len(queues[s]) and end % turns[s] and queues[s][end][0] == queues[s][sent[s]][0]:
                    end += 1
                if end - sent[s] > deficit[s] + 1e-9:
                    break
                deficit[s] -= end - sent[s]
                expected += queues[s][sent[s] : end]
                sent[s] = end
    assert packed == expected


def test_packing_spreads_each_of_many_sources_over_all_windows(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    large = [("large", 40), ("larger", 80)]
    sources = [source for source, n in large for _ in range(n)] + [f"small{i}" for i in range(1500)]
    texts = ["word " * (199 if source.startswith("large") else 15) for source in sources]
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, sources, strict=True)), "doc_id long, text string, source string")
    pieces = pack(rows.coalesce(1), path, length=2048, turn=64).collect()
    total, quarters = sum(p["length"] for p in pieces), {}
    for piece in pieces:
        source = sources[piece["doc_id"]][:6].rstrip("0123456789")
        quarter = 4 * (2048 * piece["sequence_id"] + piece["offset"]) // total
        quarters.setdefault(source, [0] * 4)[min(3, quarter)] += piece["length"]
    assert len(quarters) == 3
    for counts in quarters.values():
        assert min(counts) > 0.8 * sum(counts) / 4


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), PieceCodec(path)
    texts = [*_varied_texts(), "a  b ", " " * 50, "x" * 500, "日本語 \U0001f600", "<s> 1,234.5²"]
    for text in texts:
        assert codec.encode(text).tolist() == library.encode(text or "")
    rows = decode_pieces(encode_pieces(_documents(spark, texts), model_file=path), model_file=path).collect()
    assert [r["decoded"] for r in rows] == [r["text"] or "" for r in rows]


def test_words_are_remembered_once_whatever_their_case_and_mark():
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), WordTokenizer(path)
    texts = ["Word word, WORD. word", "ΑΣ, ΑΣ. İ É, don't, a,. b.. 4, x.\ty.\nz,", "Ça\xa0va, µ. _, ²."]
    for n, (text, ids) in enumerate(zip(texts, words.encode(texts), strict=True)):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids
        assert n or set(words.known.recent) == {"word", ",", "."}


def test_a_worker_keeps_what_it_learned_of_pieces():
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    kept_codec(path).encode("unheardof")
    assert "▁unheardof" in kept_codec(path).known.recent


def test_licences_match_whole_texts_and_lines_in_any_spelling(spark):
    mit = TEXTS["MIT"][0]
    texts = [
        f"Copyright (c) 2020 Somebody\n\n{mit.upper().replace(',', ' ,')}",
        "A story.\nReleased under the MIT Licence\nIts end.",
        "A story released under the MIT License.",
        None,
        "",
    ]
    found = {(r["doc_id"], r["licence"]): (r["whole_text"], r["n_lines"]) for r in scan_licences(_documents(spark, texts)).collect()}
    assert found == {(0, "MIT"): (True, 0), (1, "MIT"): (False, 1)}


@pytest.mark.parametrize(
    "line",
    ["© 2020 Foo", "(c) 2020 Foo", "Copyright Foo Inc. 2020", "Copyright Foo, 2019-2021. All rights reserved.", "Copyright © Foo\nAll rights reserved."],
)
def test_licences_are_found_below_any_usual_copyright_line(spark, line):
    # Made-up holders for the test.
    found = scan_licences(_documents(spark, [f"{line}\n\n{TEXTS['MIT'][0]}"])).collect()
    assert [(r["licence"], r["whole_text"]) for r in found] == [("MIT", True)]


def test_licences_are_found_as_whole_texts(spark):
    folder = resources.files("gemline.llm").joinpath("licences")
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "MPL-2.0", "Unlicense"]
    texts = [f"Copyright (c) 2020, Somebody\n\n{folder.joinpath(f'{name}.txt').read_text('utf-8')}" for name in names]
    texts[2] = texts[2].replace("the copyright holder nor", "Somebody nor")
    found = scan_licences(_documents(spark, texts)).filter("whole_text").collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == set(enumerate(names))


def test_licences_of_a_table_of_the_caller(spark):
    texts = ["Do with this what you like.", "A story.\nDo with this what you like!"]
    documents = _documents(spark, texts)
    found = scan_licences(documents, known=known_digests(documents, {"own": texts[:1]})).collect()
    assert {(r["doc_id"], r["whole_text"], r["n_lines"]) for r in found} == {(0, True, 1), (1, False, 1)}


def test_languages_of_held_out_documents(spark, sf_medium):
    documents = spark.read.parquet(f"{sf_medium}/documents.parquet")
    model = language.train(documents.filter("doc_id % 4 <> 0"))
    found = language.identify_languages(documents.filter("doc_id % 4 = 0"), model).join(documents, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    assert found.filter("alike").count() >= 0.99 * found.count()
    odd = language.identify_languages(_documents(spark, [None, "", "123 !?"]), model).collect()
    assert [(r["lang_pred"], r["score"], r["alike"]) for r in odd] == [("und", 0.0, False)] * 3


def test_languages_are_learned_from_distinct_and_from_long_texts(spark, monkeypatch):
    # Made up for this test: 40 English texts beside a thousand copies of one, and a single German text, which is long.
    english = [f"the weather of the {word} was good and they went there" for word in map(chr, range(192, 232))]
    german = "0 " * language.EXAMPLE_CHARS + "das Wetter ist schön und die Kinder spielen im Garten " * 10
    rows = [(text, "en") for text in [*english, *["this one has been copied often"] * 1000]] + [(german, "de")]
    learned = []
    monkeypatch.setattr(language, "LanguageModel", lambda texts, languages: learned.extend(zip(languages, texts, strict=True)))
    language.train(spark.createDataFrame(rows, "text string, lang string"), examples=41)
    assert [code for code, _ in learned] == ["de"] + ["en"] * 41
    assert learned[0][1].startswith("das Wetter")


def test_corpus_keeps_only_texts_in_its_languages(spark, sf_medium):
    documents = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for this test: sentences in languages that the corpus does not have, and random letters.
    others = [
        "De kinderen spelen in het park terwijl hun ouders op een bankje zitten en over het weer praten.",
        "La casa editrice ha pubblicato un nuovo libro sulla storia della città, e molti lo hanno già letto.",
        "Wczoraj wieczorem poszliśmy do kina, ale film był tak nudny, że wyszliśmy przed końcem.",
        "Το βιβλίο βρίσκεται πάνω στο τραπέζι δίπλα στο παράθυρο.",
        "xqzv kjwpt qqmrb zzgh vbnxk wqpl jhgtr mnbvcx plkq zxcvq wrtpsd fghjk",
    ]
    added = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(others)], documents.schema)
    kept = corpus_pipeline.documents_in_known_languages(spark, documents.unionByName(added), sf_medium)
    assert kept.filter("doc_id < 0").count() == 0
    assert kept.count() >= 0.99 * documents.count()


def test_quality_of_held_out_documents(spark, sf_medium):
    documents, labels = (spark.read.parquet(f"{sf_medium}/{name}.parquet") for name in ("documents", "labels"))
    classifier = quality.train(documents, labels.filter("doc_id % 3 <> 0"))
    judged = quality.judge_quality(documents, classifier).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    assert judged.filter(F.col("good") == (F.col("quality") == 1)).count() >= 0.95 * judged.count()
    named = _documents(spark, [None, "", "Some words here."]).withColumnsRenamed({"n": "_host", "digest": "_path"})
    odd = quality.judge_quality(named, classifier).orderBy("doc_id").collect()
    assert [(r["_host"], r["_path"]) for r in odd] == [(0, "x"), (1, "x"), (2, "x")]
    assert [r["good"] for r in odd[:2]] == [False, False]
    with pytest.raises(ValueError):
        quality.train(documents, labels.filter("quality = 1"))


def test_learning_languages_keeps_few_copies_of_its_table():
    # Made up for this test: texts of two families, so that each learns from half of the table.
    texts = [f"{words} {n}" for n in range(600) for words in ("these are words of a text", "ce sont les mots du texte")]
    tracemalloc.start()
    try:
        language.LanguageModel(texts, ["en", "fr"] * 600)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2.5 * len(texts) * language.FEATURES * 4


def test_all_steps_share_one_set_of_python_workers(spark):
    use_small_batches(spark)
    kind = F.pandas_udf(lambda ids: pd.Series([os.environ.get("SPARK_SIMPLIFIED_TRACEBACK", "full")] * len(ids)), "string")
    assert {row[0] for row in spark.range(4).select(kind("id")).collect()} == {"full"}
